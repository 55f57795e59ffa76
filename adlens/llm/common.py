"""Helpers shared by the text operators: stored intermediate tables, word patterns and ranks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.tables import new_work_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    The table cuts the lineage. Later steps read it once per use, and a lost
    executor costs only the tasks that it was running.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def rank_within(df: DataFrame, keys: list[str], order: list[str], slices: int = 64) -> DataFrame:
    """Add ``rank``: each row's position from 0 among the rows with equal ``keys``.

    Rows of a key are dealt to ``slices`` by a hash of their ``order`` columns.
    They are sorted only inside a slice, so a key that holds a third of all rows
    is ranked by many tasks. The keys must not be null. ``df`` is read twice, so
    it should be a stored table.
    """
    at = [*keys, "_slice"]
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy(*at).agg(F.count(F.lit(1)).alias("_n"))
        .select(*at, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    own = F.row_number().over(Window.partitionBy(*at).orderBy(*order)) - 1
    return (
        dealt.withColumn("_own", own).join(before, at)
        .withColumn("rank", F.col("_before") + F.col("_own"))
        .drop("_slice", "_before", "_own")
    )
