"""Consecutive-value analysis that stays parallel under heavy skew.

Finding the gap between each value and the next one within a group
(offsets within a topic partition, write times within a stream) is a window
over the whole group in the usual formulation, which puts a hot group into a
single task.  Here the values are first cut into fixed-width chunks: the
window runs inside each (group, chunk) only, and the gaps that cross chunk
boundaries come from a second, tiny window over per-chunk minima and maxima.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, group_cols: list, value_col: str, chunk_width: int) -> DataFrame:
    """All pairs of consecutive distinct non-NULL values per group.

    ``value_col`` must be integral (e.g. offsets or epoch microseconds).
    Returns ``group_cols + [prev_value, next_value]``.
    """
    values = df.where(F.col(value_col).isNotNull()).select(
        *group_cols,
        F.col(value_col).alias("_v"),
        F.floor(F.col(value_col) / F.lit(chunk_width)).alias("_chunk"),
    )
    # One row per distinct value (partial aggregation removes repeats map-side).
    distinct = values.distinct()
    in_chunk = Window.partitionBy(*group_cols, "_chunk").orderBy("_v")
    inner = distinct.select(
        *group_cols,
        F.lag("_v").over(in_chunk).alias("prev_value"),
        F.col("_v").alias("next_value"),
    ).where(F.col("prev_value").isNotNull())
    chunks = distinct.groupBy(*group_cols, "_chunk").agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    across = Window.partitionBy(*group_cols).orderBy("_chunk")
    boundary = chunks.select(
        *group_cols,
        F.lag("_hi").over(across).alias("prev_value"),
        F.col("_lo").alias("next_value"),
    ).where(F.col("prev_value").isNotNull())
    return inner.unionByName(boundary)
