"""Campaign and ad metrics over a set of events.

One aggregate, parameterised by grouping keys and a column prefix, yields
both levels.  Spark runs it as a partial (map-side) aggregate followed by a
final aggregate, so a campaign that holds a large share of all events is
pre-combined in every task before the shuffle and never lands whole on one
task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M


def metric_aggregates(prefix: str, event_type="event_type", cost="cost_per_click") -> list:
    """Aggregate expressions for unrounded clicks, impressions and cost."""
    return [
        M.click_count(event_type).alias(f"{prefix}_clicks"),
        M.impression_count(event_type).alias(f"{prefix}_impressions"),
        M.click_cost_sum(event_type, cost).alias(f"{prefix}_cost_exact"),
    ]


def finish_metrics(df: DataFrame, keys: list, prefix: str, extra=()) -> DataFrame:
    """Round cost, add interactions and CTR, and order the columns as stored."""
    clicks, imps = f"{prefix}_clicks", f"{prefix}_impressions"
    inter = f"{prefix}_interactions"
    return df.select(
        *keys,
        clicks,
        imps,
        M.round_money(f"{prefix}_cost_exact").alias(f"{prefix}_cost"),
        M.interactions(clicks, imps).alias(inter),
        *extra,
    ).withColumn(f"{prefix}_ctr", M.ctr_percent(clicks, inter))


def grouped_metrics(events: DataFrame, keys: list, prefix: str) -> DataFrame:
    """Clicks, impressions, cost, interactions and CTR per group of ``keys``."""
    agg = events.groupBy(*keys).agg(*metric_aggregates(prefix))
    return finish_metrics(agg, keys, prefix)


def campaign_metrics(events: DataFrame) -> DataFrame:
    """The five measures per campaign, with columns named ``campaign_*``."""
    return grouped_metrics(events, ["campaign_id"], "campaign")


def ad_metrics(events: DataFrame) -> DataFrame:
    """The five measures per campaign and ad, with columns named ``ad_*``."""
    return grouped_metrics(events, ["campaign_id", "ad_id"], "ad")


def ad_partials(events: DataFrame) -> DataFrame:
    """Unrounded per-ad clicks, impressions and cost: the small table both levels share."""
    return events.groupBy("campaign_id", "ad_id").agg(*metric_aggregates("ad"))


def campaign_from_ad_partials(partials: DataFrame) -> DataFrame:
    """Roll unrounded per-ad partials up to campaign metrics (rounding last)."""
    agg = partials.groupBy("campaign_id").agg(
        F.sum("ad_clicks").alias("campaign_clicks"),
        F.sum("ad_impressions").alias("campaign_impressions"),
        F.sum("ad_cost_exact").alias("campaign_cost_exact"),
    )
    return finish_metrics(agg, ["campaign_id"], "campaign")


def ad_from_ad_partials(partials: DataFrame) -> DataFrame:
    """Finish per-ad partials into stored ad metrics."""
    return finish_metrics(partials, ["campaign_id", "ad_id"], "ad")


def metrics_rollup(events: DataFrame) -> DataFrame:
    """Ad, campaign and grand-total metrics in one result.

    One ``rollup`` aggregate computes all three levels from a single scan;
    ``grouping_id`` tells a rollup total apart from a NULL campaign or ad
    id, which is a group like any other.
    """
    agg = events.rollup("campaign_id", "ad_id").agg(*metric_aggregates("m"), F.grouping_id().alias("_level"))
    level = F.when(F.col("_level") == 0, F.lit("ad")).when(F.col("_level") == 1, F.lit("campaign")).otherwise(
        F.lit("total")
    )
    return agg.select(
        level.alias("level"),
        "campaign_id",
        "ad_id",
        F.col("m_clicks").alias("clicks"),
        F.col("m_impressions").alias("impressions"),
        M.round_money("m_cost_exact").alias("cost"),
        (F.col("m_clicks") + F.col("m_impressions")).alias("interactions"),
    ).withColumn("ctr", M.ctr_percent("clicks", "interactions"))


def competition_rank(df: DataFrame, value_col: str, rank_col: str, ranges: int = None) -> DataFrame:
    """Add ``1 + number of rows with a strictly larger value`` (ties share a rank).

    Distinct values with their row counts are range-partitioned, largest
    first, into ``ranges`` parts (default: the shuffle partition count) and
    checkpointed, so partition ids stay fixed.  Each part counts the rows
    above it with a prefix sum over the per-part totals (one row per part)
    and ranks its own values with a window that sees only that part; no
    task holds all values.  NULL values rank last.
    """
    spark = df.sparkSession
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.groupBy(F.col(value_col).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = (
        values.repartitionByRange(parts, F.desc_nulls_last("_value"))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    totals = ranged.groupBy("_part").agg(F.sum("_rows").alias("_part_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_offset"))
    above = Window.partitionBy("_part").orderBy(F.desc_nulls_last("_value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranged.withColumn("_inside", F.coalesce(F.sum("_rows").over(above), F.lit(0))).join(
        F.broadcast(offsets), "_part"
    ).select("_value", (F.col("_offset") + F.col("_inside") + 1).cast("int").alias(rank_col))
    return df.join(ranks, df[value_col].eqNullSafe(ranks["_value"])).drop("_value")


def top_k_per_group(df: DataFrame, group_col: str, order: list, k: int, spread_col: str, buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k.

    Rows of a group are first spread over ``buckets`` hash buckets of
    ``spread_col``; the top ``k`` of each (group, bucket) are kept, and the
    final ranking sees at most ``k * buckets`` candidates per group.  A
    group holding a large share of all rows is ranked by many tasks.
    """
    bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
    first = Window.partitionBy(group_col, bucket).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(group_col).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
