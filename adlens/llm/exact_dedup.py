"""Exact duplicate documents, found with a two-pass Bloom filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import SPACE_RUN, stored, text_or_empty

#: The filter has a 64-bit word for so many documents: two bits each, so about one bit in eight is set.
DOCS_PER_WORD = 4
#: A filter of more words than this is not broadcast: 2 million rows of two longs.
BROADCAST_WORDS = 1 << 21


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_words: int | None = None) -> DataFrame:
    """One row per document, with the group of equal texts that it belongs to.

    Texts are equal when they are identical after each run of white space is
    replaced by one space; a null text counts as empty. Returns ``doc_id``,
    ``keep_id`` (the smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``.

    The first pass sets two bits per text hash in a Bloom filter and notes the
    bits that were set more than once. The second pass tests every hash against
    those bits. A text all of whose bits were set once is unique and passes
    straight through; only the others are shuffled and grouped by their digest.
    The filter grows with the number of documents, so the share of unique texts
    that are grouped needlessly stays the same. It is broadcast up to
    ``BROADCAST_WORDS`` words. A larger one is dealt over the tasks by word, and
    each document's digest, never its text, goes to the word that it needs.
    ``filter_words`` sets another size.

    Exactly one row of a group is kept. Of rows that share the smallest id, as
    in a table with repeated rows, one is kept. A row without an id is kept only
    if no row of its group has one. An empty table gives an empty result.
    """
    digest = F.unhex(F.sha2(F.regexp_replace(text_or_empty(text_col), SPACE_RUN, " "), 256))
    hashed = stored(
        docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"),
                    F.monotonically_increasing_id().alias("row")),
        "text-digests",
    )
    words = filter_words or max(1, hashed.count() // DOCS_PER_WORD)
    h = F.xxhash64("digest")
    marked = hashed.select(
        "*",
        F.pmod(F.shiftright(h, 12), F.lit(words)).alias("word"),
        F.array_distinct(F.array(h.bitwiseAND(F.lit(63)), F.shiftright(h, 6).bitwiseAND(F.lit(63)))).alias("bits"),
    )
    set_twice = (
        marked.select("word", F.explode("bits").alias("bit"))
        .groupBy("word", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("twice"))
    )
    if words <= BROADCAST_WORDS:
        set_twice = F.broadcast(set_twice)
    mask = F.expr("aggregate(bits, 0L, (m, b) -> m | shiftleft(1L, cast(b as int)))")
    tested = (
        marked.withColumn("mask", mask).join(set_twice, "word", "left")
        .withColumn("maybe_repeated", F.coalesce(F.expr("twice & mask = mask"), F.lit(False)))
    )
    hex_digest = F.lower(F.hex("digest")).alias("text_sha256")
    unique = tested.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), hex_digest,
    )
    repeated = tested.where("maybe_repeated").select("doc_id", "digest", "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = stored(
        repeated.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")),
        "text-groups",
    )
    grouped = repeated.join(groups, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), hex_digest,
    )
    return unique.unionByName(grouped)
