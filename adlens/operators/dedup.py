"""Count each event once when the topic holds re-sent or re-stored copies.

The first copy of each event id is chosen by an aggregate - the minimum of
a struct led by (partition, offset) - so copies are combined inside every
task before the shuffle.  Even an id whose copies make up a large share of
all records reaches the final aggregate as one row per task.

Records without an event id cannot be matched and all count.  They are
grouped by their own position instead, so they spread over tasks, and a
record stored twice at one position is restored by its copy count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, tracked: Column, keys: list, order_cols: list, untracked_key: Column) -> DataFrame:
    """One row per ``keys`` among tracked rows (smallest in ``order_cols``); all untracked rows.

    Untracked rows are grouped by ``untracked_key``; rows sharing that key
    must be identical, and each group is expanded back to its row count.
    """
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    grouped = df.groupBy(
        F.when(tracked, F.struct(*keys)).alias("_key"),
        F.when(~tracked, untracked_key).alias("_untracked"),
    ).agg(
        F.min(F.struct(*order_cols, *[F.col(k).alias(f"_k_{k}") for k in keys], *others)).alias("_first"),
        F.count(F.lit(1)).alias("_copies"),
    )
    copies = F.when(F.col("_untracked").isNotNull(), F.col("_copies")).otherwise(F.lit(1))
    expanded = grouped.select("_first", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("_n"))
    return expanded.select(
        *[F.col(f"_first._k_{c}").alias(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns]
    )


def first_copy_per_event(events: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Keep, per non-NULL id, the copy with the smallest (partition, offset); keep all NULL-id records.

    Every column of ``events`` is carried through the aggregate, so select
    the columns a report needs first (the raw message is large).
    """
    return keep_first(
        events,
        F.col(id_col).isNotNull(),
        [id_col],
        ["partition", "offset"],
        F.struct("partition", "offset"),
    )
