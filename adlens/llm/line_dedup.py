"""Repeated runs of lines across documents, found by winnowing and deleted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import SPACE_RUN, WORD, stored, text_or_empty

#: No run of fewer words is ever deleted.
NOISE_WORDS = 30
#: Every repeated run of at least this many words is found.
GUARANTEE_WORDS = 50
#: 64-bit words of the filter of changed texts: at most 2 million rows of two longs are broadcast.
FILTER_WORDS = 1 << 21


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per line that has a word: document, position, hash, and words before and in it."""
    line = F.trim(F.regexp_replace("line", SPACE_RUN, " "))
    text = text_or_empty(text_col)
    rows = (
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"),
                    F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .select("doc", "version", "pos", F.xxhash64(line).alias("h"),
                F.regexp_count("line", F.lit(WORD)).cast("long").alias("words"))
        .where("words > 0")
    )
    by_pos = Window.partitionBy("doc", "version").orderBy("pos")
    once = rows.withColumn("prev", F.lag("pos").over(by_pos)).where("prev is null or prev <> pos").drop("prev")
    return once.withColumn("start", F.sum("words").over(by_pos) - F.col("words"))


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, noise_words: int, guarantee_words: int) -> DataFrame:
    """The chosen grams with the lines around them."""
    by_start = Window.partitionBy("doc", "version").orderBy("start")
    slack = guarantee_words - noise_words
    gram = by_start.rangeBetween(0, noise_words - 1)
    line = F.struct("pos", "h")
    grams = (
        _lines(docs, id_col, text_col)
        .withColumn("gram_lines", F.collect_list("h").over(gram))
        .withColumn("gram_words", F.sum("words").over(gram))
        .withColumn("gram", F.when(F.col("gram_words") >= noise_words, F.xxhash64("gram_lines")))
        .withColumn("smallest", F.min("gram").over(by_start.rangeBetween(0, slack)))
        # A gram is the minimum of some window when no window that holds it has a larger minimum.
        .withColumn("largest_min", F.max("smallest").over(by_start.rangeBetween(-slack, 0)))
        # What follows a gram's first line is measured from that line's end, however long the line is.
        .withColumn("from_here", F.collect_list(line).over(by_start.rangeBetween(0, guarantee_words - 1)))
        .withColumn("after", F.lead("from_here").over(by_start))
        .withColumn("behind", F.collect_list(line).over(by_start.rangeBetween(-guarantee_words, -1)))
    )
    ahead = F.coalesce(F.concat(F.array(line), "after"), F.array(line))
    return grams.where("gram = largest_min").select(
        "doc", "version", "start", "gram", F.size("gram_lines").alias("gram_size"), ahead.alias("ahead"),
        F.reverse("behind").alias("behind"),
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   noise_words: int = NOISE_WORDS, guarantee_words: int = GUARANTEE_WORDS) -> DataFrame:
    """Positions of the lines to delete, with one row per document that has any.

    Returns ``doc``, ``version`` (a hash of the text) and ``positions`` (of lines, from 0).

    A gram is the shortest run of lines from a given line on with at least
    ``noise_words`` words. Among the grams that start within ``guarantee_words -
    noise_words`` words of each other, the one with the smallest hash is a
    fingerprint. So two copies of a run of ``guarantee_words`` words always share
    a fingerprint. Each one is extended line by line in both directions, past the
    point where the next fingerprint must lie. Every such run is compared with the
    first one of the same lines, by document id and then position. Different
    copies can therefore hold different parts of a run, and they never form pairs.
    """
    prints = stored(_fingerprints(docs, id_col, text_col, noise_words, guarantee_words), "line-fingerprints")
    repeated = prints.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    # A line ahead or behind repeats when all lines from the gram up to it do.
    reached = F.expr(
        "concat(transform(ahead, (x, i) -> struct(xxhash64(0, slice(ahead.h, 1, greatest(i + 1, gram_size))) as run, x.pos as pos)),"
        " transform(behind, (x, i) -> struct(xxhash64(1, slice(behind.h, 1, i + 1)) as run, x.pos as pos)))"
    )
    runs = stored(
        prints.join(repeated, "gram").select("gram", F.struct("doc", "version", "start").alias("place"), F.explode(reached).alias("to"))
        .select("gram", "place", "to.run", "to.pos"),
        "line-runs",
    )
    first = runs.groupBy("gram", "run").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    return (
        runs.join(first.drop("last"), ["gram", "run"]).where("place <> first")
        .groupBy("place.doc", "place.version").agg(F.collect_set("pos").alias("positions"))
    )


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       noise_words: int = NOISE_WORDS, guarantee_words: int = GUARANTEE_WORDS) -> DataFrame:
    """The documents without lines that repeat a run from earlier in the corpus.

    All columns and rows stay, and ``text_col`` loses the repeated lines.
    ``lines_deleted`` counts them. Lines are equal when they have the same words.
    The earliest copy of a run stays whole, where earliest means the smallest
    document id and then the first position. A later copy loses every line of the
    run, which can leave an empty text. Runs below ``noise_words`` words always
    stay, and those of ``guarantee_words`` or more always go.

    A null text stays null, and an empty table gives an empty one. Documents
    without an id come before all others. Rows that repeat id and text count as
    one document and get the same result.

    Only texts that lose lines are shuffled, and a few others that a small filter
    of text hashes takes for them.
    """
    found = stored(
        repeated_lines(docs, id_col, text_col, noise_words, guarantee_words).select(
            F.col("doc").alias("_run_doc"), F.col("version").alias("_run_version"), F.col("positions").alias("_run_lines")),
        "repeated-lines",
    )
    version = F.xxhash64(text_or_empty(text_col))
    words = min(FILTER_WORDS, 1 << max(10, (found.count() // 4).bit_length()))

    def at(h: Column) -> Column:
        return F.pmod(F.shiftright(h, 6), F.lit(words))

    bit = F.expr("shiftleft(1L, cast(_run_version & 63 as int))")
    marks = found.groupBy(at(F.col("_run_version")).alias("_run_word")).agg(F.bit_or(bit).alias("_run_bits"))
    marked = docs.join(F.broadcast(marks), at(version) == F.col("_run_word"), "left")
    changes = F.coalesce(F.getbit("_run_bits", F.pmod(version, F.lit(64)).cast("int")) == 1, F.lit(False))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    joined = marked.where(changes).select(*columns).join(
        found, (version == F.col("_run_version")) & F.col(id_col).eqNullSafe(F.col("_run_doc")), "left")
    # The inner array holds the split text, so that it is split once and not once per line.
    rest = F.expr(
        f"transform(array(split(`{text_col}`, '\\n')), lines -> array_join(transform("
        "array_except(sequence(0, size(lines) - 1), _run_lines), i -> lines[i]), '\\n'))[0]"
    )
    cleaned = joined.select(
        *[F.when(F.col("_run_lines").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in docs.columns],
        F.coalesce(F.size("_run_lines"), F.lit(0)).alias("lines_deleted"),
    )
    return marked.where(~changes).select(*columns, F.lit(0).alias("lines_deleted")).union(cleaned)
