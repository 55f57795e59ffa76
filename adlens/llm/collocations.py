"""Phrases whose words belong together, mined by dynamic itemset counting."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored, text_or_empty
from adlens.sources.tables import new_work_dir

#: Parts of the corpus that are scanned in turn. A phrase is counted in each part once.
SHARDS = 3
#: Entries of the table that says which phrases reached the threshold. If phrases share an entry, more are counted than needed.
SLOTS = 1 << 22
#: Words that a task counts at once.
CHUNK_WORDS = 1_000_000

_NEVER = 255
# No UTF-8 text has the byte ff, so it can stand for a break between pieces.
_BREAK = b"\xff"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK)


class Words:
    """Words of one language as numbers, in order, with 0 for a break."""

    def __init__(self):
        self.number: dict[bytes, int] = defaultdict(count().__next__)  # refers to nothing that refers back, so it is freed at once
        self.parts = [np.array([self.number[_BREAK]])]

    def add(self, text: bytes) -> int:
        """Append a text and return how many words and breaks it has."""
        words = text.translate(_FOLD).replace(_BREAK, b" \xff ").split()  # on bytes: by space and tab, as no other white space is left
        self.parts += [np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)]
        return len(words)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two words' hashes in order, as ``_hash`` makes it."""
    return a ^ (b << np.uint64(31) | b >> np.uint64(33))


def _hash() -> Column:
    """The hash of a phrase of one or two words in its language."""
    first, second = (F.xxhash64("lang", F.get(F.split("phrase", " "), i)) for i in (0, 1))
    turned = F.shiftleft(second, 31).bitwiseOR(F.shiftrightunsigned(second, 33))
    return F.when(F.col("size") == 1, first).otherwise(first.bitwiseXOR(turned))


def count_phrases(words: Words, lang: str, step: int, shards: int, reached: list[np.ndarray]) -> Iterator[tuple]:
    """Count the phrases that are active in a step, as (size, phrases, counts) for each size that has any.

    ``reached`` holds, for phrases of one and of two words, the step in which the
    phrases of a slot reached the threshold. A longer phrase is active in the
    ``shards`` steps after both of its parts did.
    """
    ids, names, slots = np.concatenate(words.parts), np.array(list(words.number), object), np.uint64(len(reached[0]) - 1)
    seed = xxhash.xxh64_intdigest(lang, 42)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.number), np.uint64, len(names))
    if step < shards:
        yield 1, names[1:], np.bincount(ids, minlength=len(names))[1:]

    def active(since: np.ndarray) -> np.ndarray:
        return np.flatnonzero((since < step) & (step <= since.astype(int) + shards))

    since = reached[0][hashes & slots]
    since[0] = _NEVER
    since = np.maximum(since[ids[:-1]], since[ids[1:]])
    if len(at := active(since)):
        pairs, n = np.unique(ids[at] * len(names) + ids[at + 1], return_counts=True)
        a, b = np.divmod(pairs, len(names))
        yield 2, names[a] + b" " + names[b], n

    begun = np.flatnonzero(since < step)
    of_pair = np.full(len(since), _NEVER, np.uint8)
    # Another pair can have marked the slot before these words got there, so the later step counts.
    of_pair[begun] = np.maximum(since[begun], reached[1][_pair(hashes[ids[begun]], hashes[ids[begun + 1]]) & slots])
    if len(at := active(np.maximum(of_pair[:-1], of_pair[1:]))):
        pairs, pair = np.unique(ids[at] * len(names) + ids[at + 1], return_inverse=True)
        triples, n = np.unique(pair * len(names) + ids[at + 2], return_counts=True)
        pair, c = np.divmod(triples, len(names))
        a, b = np.divmod(pairs[pair], len(names))
        yield 3, names[a] + b" " + names[b] + b" " + names[c], n


def _scan(shard: DataFrame, step: int, shards: int, reached: list[np.ndarray]) -> DataFrame:
    """Each task's counts of the active phrases in a shard: ``lang``, ``size``, ``phrase`` and ``n``."""
    table = shard.sparkSession.sparkContext.broadcast(reached)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, Words] = defaultdict(Words)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in by_lang.items():
                for size, phrases, n in count_phrases(words, lang, step, shards, table.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(n)), pa.repeat(pa.scalar(size, pa.int32()), len(n)), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(n)], ["lang", "size", "phrase", "n"])
            by_lang.clear()

        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held += by_lang[lang].add(text.as_py())
                if held >= CHUNK_WORDS:
                    yield from counted()
                    held = 0
        yield from counted()

    counts = stored(shard.mapInArrow(scan, "lang string, size int, phrase string, n long"), "phrase-counts")
    table.destroy()
    return counts


def _mark(reached: list[np.ndarray], found: DataFrame, step: int) -> None:
    """Note the step for the slots of phrases that reached the threshold. They come as bitmaps, whose size is bounded."""
    slot = F.col("hash").bitwiseAND(len(reached[0]) - 1) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    for size, bucket, bits in found.groupBy("size", F.bitmap_bucket_number(slot)).agg(bits).collect():
        first = 32768 * (bucket - 1)
        slots = first + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        new = slots[reached[size - 1][slots] == _NEVER]
        reached[size - 1][new] = step


def phrase_counts(docs: DataFrame, least: int = 10, text_col: str = "text", lang_col: str = "lang",
                  shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """How often words and phrases of up to three words occur in each language: ``lang``, ``size``, ``phrase`` and ``n``.

    Holds every word, and every longer phrase that occurs at least ``least`` times.

    The corpus is cut into shards that are scanned in a cycle. Words are counted from
    the start. A longer phrase joins as soon as both phrases that it is made of reach
    the threshold, within a shard or over their whole cycle, and is counted until it
    has seen each shard once. So lengths are counted side by side, and few rare phrases ever.
    """
    folder = new_work_dir(docs.sparkSession, "phrase-shards")
    docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text_or_empty(text_col).cast("binary").alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"),
    ).write.partitionBy("shard").parquet(folder)
    texts = docs.sparkSession.read.schema("lang string, text binary, shard int").parquet(folder)
    reached = [np.full(slots, _NEVER, np.uint8) for _ in range(2)]
    counts: list[DataFrame] = []
    totals: list[DataFrame] = []
    for step in range(3 * shards):
        found = _scan(texts.where(F.col("shard") == step % shards).drop("shard"), step, shards, reached)
        counts.append(found)
        # Hashes do here, because a phrase that is taken for another is only counted needlessly.
        # So does leaving out what a task saw once, most of the rows: it can only delay a phrase until the cycle's total.
        seen = found.where("size < 3 and n > 1").select("size", _hash().alias("hash"), "n").groupBy("size", "hash")
        _mark(reached, seen.agg(F.sum("n").alias("n")).where(F.col("n") >= least), step)
        size, rest = divmod(step + 1, shards)
        if not rest:  # all phrases of this size have seen each shard, from step size - 1 at the earliest
            seen = reduce(DataFrame.union, counts[size - 1 :]).where(F.col("size") == size)
            total = seen.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            total = stored(total.where((F.col("n") >= least) | F.lit(size == 1)).withColumn("size", F.lit(size)), "phrase-totals")
            totals.append(total)
            if size < 3:
                _mark(reached, total.where(F.col("n") >= least).select("size", _hash().alias("hash")), step)
    return reduce(DataFrame.union, totals)


def _big(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 10, first: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The ``first`` phrases of each language whose words occur together most exclusively.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its two parts), ``n`` (words of the language) and ``score``: a
    million times ``a * a / (l * r)``, rounded down. A phrase of three words is cut
    where it scores lowest. Ties go to the more frequent phrase, and then by text.

    Words are separated by spaces and tabs and compared without the case of A-Z;
    phrases never cross punctuation or the end of a line. A phrase that lies inside a
    longer one in at least half of its occurrences is left out.

    A null text has no words. Texts without a language form the language ``und``.
    Repeated rows count each, and an empty table gives an empty result.
    """
    counts = phrase_counts(docs, least, text_col, lang_col, shards, slots)
    n = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= least)
    part = common.select("lang", "phrase", "n")
    word = F.split("phrase", " ")
    cuts = common.where("size > 1").select(
        "lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select("*", F.array_join(F.slice(word, 1, F.col("k")), " ").alias("left"),
             F.array_join(F.slice(word, F.col("k") + 1, F.col("size")), " ").alias("right"))
    scored = (
        cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("square", _big("a") * _big("a")).withColumn("product", _big("l") * _big("r"))
        .withColumn("score", F.expr("1000000 * square div product"))
        .groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.explode(F.array(F.array_join(F.slice(word, 1, 2), " "), F.array_join(F.slice(word, 2, 2), " ")))
    longer = (
        common.where("size = 3").select("lang", "n", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    apart = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first).join(n, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
