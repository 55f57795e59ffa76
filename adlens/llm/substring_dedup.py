"""Passages that repeat anywhere in a corpus, found by recompression and removed."""

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress, count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored

#: Rounds of naming; after six, a symbol stands for six words on average.
ROUNDS = 6
#: Words that a task handles at once; a longer text is handled whole.
CHUNK_WORDS = 100_000

_MULTIPLY = np.random.default_rng(13).integers(0, 1 << 63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)  # odd
_WALL = b"\xff"  # no UTF-8 text has this byte


class Chunk:
    """Words of some texts in a row, with a wall before and after each text.

    ``name`` holds two 64-bit hashes of every word, which are 0 at a wall.
    """

    def __init__(self, texts: list[list[bytes]]):
        number: dict[bytes, int] = defaultdict(count().__next__)  # refers to nothing that refers back, so it is freed at once
        wall = [_WALL]
        ids = [np.fromiter(map(number.__getitem__, part), np.int32, len(part)) for words in texts for part in (wall, words)]
        ids = np.concatenate([*ids, np.zeros(1, np.int32)])
        name = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, number)), "<u8").reshape(-1, 2) | np.uint64(1)
        name[0] = 0
        self.name = name[ids].T.copy()
        self.first = np.cumsum([1] + [len(words) + 1 for words in texts])  # each text's first word


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of the batch's texts, some texts at a time, with the row of the first one. The texts are its last column."""
    start, some, size = 0, [], 0
    unpack = zstandard.ZstdDecompressor().decompress if batch.schema.names[-1] == "packed" else bytes
    for i, text in enumerate(batch.column(batch.num_columns - 1)):
        some.append(unpack(text.as_py() or b"").split())  # on bytes: ASCII white space only
        size += len(some[-1])
        if size >= CHUNK_WORDS or i == batch.num_rows - 1:
            yield start, some
            start, some, size = i + 1, [], 0


def recompress(word: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rename runs and pairs of symbols, round by round.

    Takes word hashes, 0 at walls. A round first gives each run of one symbol a new
    name. It then splits all names in two halves, and gives a new name to each pair
    of a left symbol and a right one behind it. A new name depends on the old ones
    alone, so it is the same all over the corpus.

    Returns the symbols' names and, for each, the range of words that it follows from:
    wherever these words stand, they give this symbol at the same place. The range
    reaches over a symbol's own words, because its neighbours decide whether it grows.
    """
    name = word
    start = np.arange(len(word), dtype=np.int32)
    end = start + 1
    low, high = start, end
    for multiply in _MULTIPLY[:rounds]:
        first = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (name[1:] == 0)])
        last = np.r_[first[1:], len(name)] - 1
        runs = last - first
        before, behind = low[first[1:] - 1], high[first[1:]]  # what the symbols beside each border follow from
        name, start, end, low, high = name[first], start[first], end[last], low[first], high[last]
        long = np.flatnonzero(runs)
        name[long] = (name[long] ^ runs[long].astype(np.uint64)) * _MULTIPLY[-1] | np.uint64(1)
        # A run ends where the next symbol differs. Mostly its nearest word shows that.
        differs = word[start[1:]] != word[start[:-1]]
        high[:-1] = np.maximum(high[:-1], np.where(differs, end[:-1] + 1, behind))
        differs = word[end[1:] - 1] != word[end[:-1] - 1]
        low[1:] = np.minimum(low[1:], np.where(differs, start[1:] - 1, before))

        text = name != 0
        left = (name * multiply).view(np.int64) < 0
        right = text & ~left
        left &= text
        pair = np.flatnonzero(left[:-1] & right[1:])
        # A left symbol needs to know the next one, and a right symbol the one before.
        high[:-1] = np.where(left[:-1], high[1:], high[:-1])
        low[1:] = np.where(right[1:], low[:-1], low[1:])
        mixed = (name[pair] * _MULTIPLY[-2]) ^ (name[pair + 1] * _MULTIPLY[-3])
        name[pair] = (mixed ^ (mixed >> np.uint64(31))) * _MULTIPLY[-4] | np.uint64(1)
        end[pair] = end[pair + 1]
        stay = np.ones(len(name), bool)
        stay[pair + 1] = False
        name, start, end, low, high = name[stay], start[stay], end[stay], low[stay], high[stay]
    return name, low, high


def _parse(docs: DataFrame, window: int) -> DataFrame:
    """A row per text: ``row``, ``doc_id``, ``n_words``, its words' ``sha256``, the words ``packed``, and its symbols with their ranges.

    Only symbols that follow from at most ``window`` words of the text are listed. A
    range is written as one number, start and end in 32 bits each.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for start, texts in chunks(batch):
                chunk = Chunk(texts)
                name, low, high = recompress(chunk.name[0])
                doc = np.searchsorted(chunk.first, low, "right") - 1
                begin = chunk.first[doc]
                inside = (name != 0) & (doc >= 0) & (high < chunk.first[np.minimum(doc + 1, len(texts))]) & (high - low <= window)
                doc, place = doc[inside], ((low - begin) << 32 | (high - begin))[inside]
                offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
                joined = [b" ".join(words) for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, len(texts)) for c in (0, 1)), pa.array(map(len, texts), pa.int64()),
                     pa.array([sha256(t).hexdigest() for t in joined], pa.string()), pa.array(map(pack, joined), pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(name[inside].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(place.astype(np.int64)))],
                    ["row", "doc_id", "n_words", "sha256", "packed", "names", "places"])

    return stored(docs.mapInArrow(
        parse, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, sha256 string, "
        "packed binary, names array<long>, places array<long>"), "text-symbols")


def _suspects(parsed: DataFrame, window: int) -> DataFrame:
    """``row`` and ``open`` for each text with windows that may repeat: the ranges of their first words.

    A window that holds the whole range of a symbol found only once is found only once
    itself. What decides is the symbols that are unique, so copies are counted, never paired.
    """
    symbol = F.explode(F.arrays_zip("names", "places")).alias("s")
    unique = (
        parsed.select("row", symbol).groupBy("s.names")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min("s.places").alias("place")).where("n = 1")
        .groupBy("row").agg(F.collect_list("place").alias("places"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, n_words, places in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                starts = n_words - window + 1
                place = places.values.to_numpy(zero_copy_only=False) if places.is_valid else np.zeros(0, np.int64)
                step = np.bincount(np.maximum((place & 0xFFFFFFFF) - window, 0), minlength=starts + 2)[: starts + 1]
                step = step - np.bincount(np.minimum((place >> 32) + 1, starts), minlength=starts + 1)
                edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(step[:-1]) == 0, False]))
                if len(edges):
                    rows.append(row)
                    found.append(edges.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(found, pa.list_(pa.int32()))], ["row", "open"])

    long_enough = parsed.where(F.col("n_words") >= window).select("row", "n_words").join(unique, "row", "left")
    return stored(long_enough.mapInArrow(search, "row long, open array<int>"), "suspect-windows")


def _copies(parsed: DataFrame, window: int) -> DataFrame:
    """``row`` and ``first`` for each text of at least ``window`` words that others equal: whether it speaks for its group."""
    whole = parsed.where(F.col("n_words") >= window).select("row", "sha256")
    groups = whole.groupBy("sha256").agg(F.min("row").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(whole.join(groups, "sha256").select("row", (F.col("row") == F.col("least")).alias("first")), "equal-texts")


def _within(edges: np.ndarray) -> np.ndarray:
    """All numbers in the ranges whose starts and ends alternate in ``edges``."""
    return np.concatenate([np.arange(a, b) for a, b in edges.reshape(-1, 2)])


def _lone_windows(suspects: DataFrame, window: int) -> DataFrame:
    """``row`` and ``lone``: the first words of windows that were suspects but are found only once.

    Windows are told apart by two 64-bit hashes of their words, computed for all of them from running sums.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch):
                chunk, n = Chunk(texts), sum(map(len, texts)) + len(texts) + 1
                edges = [np.array(batch.column(1)[start + i].as_py(), np.int64) for i in range(len(texts))]
                at = [_within(e) for e in edges]
                begin = np.repeat(chunk.first[:-1], [len(a) for a in at])
                first = np.concatenate(at) + begin
                hashes = []
                for name, base in zip(chunk.name, (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)):
                    power = np.cumprod(np.full(n, base, np.uint64))
                    undo = np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))
                    total = np.r_[np.zeros(1, np.uint64), np.cumsum(name * power)]
                    hashes.append(((total[first + window] - total[first]) * undo[first]).view(np.int64))
                each = np.repeat(np.arange(start, start + len(texts)), [len(a) for a in at])
                rows, copies = (batch.column(c).to_numpy()[each] for c in (0, 2))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*hashes, rows, first - begin, copies))], ["a", "b", "row", "at", "n"])

    windows = suspects.select("row", "open", "copies", "packed").mapInArrow(digest, "a long, b long, row long, at long, n long")
    return (
        windows.groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("row").alias("row"), F.min("at").alias("at"))
        .where("n = 1").groupBy("row").agg(F.collect_list("at").alias("lone"))
    )


def drop_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``window`` words found more than once.

    All copies go, in one document or several. Words are separated by white space and
    compared exactly. Returns a row per document: ``doc_id``, ``n_words``,
    ``n_removed``, ``sha256`` of the kept words joined by one space, and ``kept_text``,
    the same as text, which is null where nothing was removed.

    Every task rewrites its texts by ``recompress``. Equal passages get equal symbols
    inside, so a passage with a symbol that no other place has is unique. The few
    windows without such a symbol are compared exactly, by 128-bit hashes. Only
    documents that have one are moved between machines. Of equal documents, one speaks for all.

    A null text counts as empty. Rows with the same id, or none, are documents of
    their own, so a repeated row loses its passages too. An empty table gives an empty result.
    """
    parsed = _parse(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                    F.col(text_col).cast("string").cast("binary").alias("text")), window)
    copies = _copies(parsed, window)
    suspects = (
        _suspects(parsed, window).join(copies, "row", "left").where("first is null or first")
        .select("row", "open", F.when(F.col("first"), 2).otherwise(1).cast("long").alias("copies"))
    )
    suspects = stored(suspects.join(parsed.select("row", "packed"), "row"), "suspect-texts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.binary(), pa.string())
        for batch in batches:
            for start, texts in chunks(batch):
                out = []
                for i, words in enumerate(texts, start):
                    row, open_, lone = (batch.column(c)[i].as_py() for c in range(3))
                    repeated = np.zeros(len(words) + window, np.int64)
                    repeated[_within(np.array(open_)) + window] = 1
                    repeated[np.array(lone or [], np.int64) + window] = 0
                    seen = np.cumsum(repeated)
                    keep = seen[window:] == seen[:-window]
                    if not keep.all():
                        left = b" ".join(compress(words, keep))
                        out.append((row, len(words) - int(keep.sum()), left, sha256(left).hexdigest()))
                columns = zip(*out) if out else ((),) * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["row", "n_removed", "kept", "changed"])

    removed = suspects.where("copies = 1").join(_lone_windows(suspects, window), "row", "left").select("row", "open", "lone", "packed").mapInArrow(
        remove, "row long, n_removed long, kept binary, changed string")
    nothing_left = copies.select("row", F.lit(None).cast("long").alias("n_removed"), F.lit(b"").alias("kept"),
                                 F.lit(sha256().hexdigest()).alias("changed"))
    unchanged = F.col("changed").isNull()
    return parsed.join(removed.union(nothing_left), "row", "left").select(
        "doc_id", "n_words", F.when(unchanged, 0).otherwise(F.coalesce("n_removed", "n_words")).alias("n_removed"),
        F.coalesce("changed", "sha256").alias("sha256"), F.col("kept").cast("string").alias("kept_text"))
