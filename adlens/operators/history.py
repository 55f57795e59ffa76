"""Queries over stored per-batch metric rows (the campaign and ad history tables).

A replayed micro-batch writes its rows a second time with a later stamp.
Rows that share a pipeline id, a batch id (neither NULL) and a group are
therefore one write: ``counted_writes`` keeps the copy with the earliest
timestamp (an aggregate, so copies are combined before the shuffle).  Rows of
older writers lack the pipeline id or the batch id and all count.  Stored costs
are doubles of whole cents; they are summed as exact two-decimal amounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.timebuckets import bucket_start, hour_start, utc_day, utc_instant
from adlens.operators.dedup import keep_first
from adlens.operators.sequences import consecutive_pairs

CENTS = "decimal(18,2)"


def group_keys(level: str) -> list:
    return ["campaign_id"] if level == "campaign" else ["campaign_id", "ad_id"]


def counted_writes(rows: DataFrame, level: str = "campaign") -> DataFrame:
    """One row per stored write: replayed copies collapse to the earliest one.

    Copies with the same earliest stamp are ordered by their measures, so
    the choice is repeatable.  The choice is an aggregate, combined inside
    each task before the shuffle, so a write with very many copies never
    lands whole in one task.  Rows without a pipeline id or a batch id all
    count; equal rows among them are kept with their multiplicity.
    """
    prefix = "campaign" if level == "campaign" else "ad"
    keys = ["pipeline_id", "batch_id", *group_keys(level)]
    measures = [f"{prefix}_{m}" for m in ("clicks", "impressions", "cost", "interactions", "ctr")]
    return keep_first(
        rows,
        F.col("pipeline_id").isNotNull() & F.col("batch_id").isNotNull(),
        keys,
        ["timestamp", *measures],
        F.struct(*rows.columns),
    )


def _sums(prefix: str) -> list:
    return [
        F.sum(f"{prefix}_clicks").alias("clicks"),
        F.sum(f"{prefix}_impressions").alias("impressions"),
        F.sum(f"{prefix}_interactions").alias("interactions"),
        F.sum(F.col(f"{prefix}_cost").cast(CENTS)).alias("cost_exact"),
    ]


def totals(rows: DataFrame, level: str = "campaign", start=None, end=None) -> DataFrame:
    """Summed measures per group over ``start <= timestamp < end`` (either bound optional).

    Bounds are datetimes, dates or ISO-8601 text, read as UTC unless they
    carry an offset.
    """
    if end is not None:
        # A copy at or after ``end`` is never the earliest of a write that counts.
        rows = rows.where(F.col("timestamp") < utc_instant(end))
    counted = counted_writes(rows, level)
    if start is not None:
        counted = counted.where(F.col("timestamp") >= utc_instant(start))
    keys = group_keys(level)
    agg = counted.groupBy(*keys).agg(*_sums(level))
    return agg.select(
        *keys,
        F.col("clicks").alias("total_clicks"),
        F.col("impressions").alias("total_impressions"),
        F.col("interactions").alias("total_interactions"),
        F.col("cost_exact").cast("double").alias("total_cost"),
        M.ctr_percent("clicks", "interactions").alias("aggregate_ctr"),
    )


def trend(rows: DataFrame, level: str = "campaign", bucket_seconds: int = 3600) -> DataFrame:
    """Summed measures per fixed time bucket and group, for line charts."""
    keys = group_keys(level)
    counted = counted_writes(rows, level).withColumn(
        "bucket_start", bucket_start("timestamp", bucket_seconds)
    )
    agg = counted.groupBy("bucket_start", *keys).agg(*_sums(level))
    return agg.select(
        "bucket_start",
        *keys,
        "clicks",
        "impressions",
        "interactions",
        F.col("cost_exact").cast("double").alias("cost"),
        M.ctr_percent("clicks", "interactions").alias("ctr"),
    )


def thinned(rows: DataFrame, level: str = "campaign", single_days: int = 2, hourly_days: int = 12) -> DataFrame:
    """The history with older rows merged, so that it stays small and keeps every total.

    Counted rows of the latest ``single_days`` UTC dates stay single (``grain`` is
    ``batch``). Those of the ``hourly_days`` dates before are merged by hour, and
    older ones by day. Dates count back from the table's latest stamp. Rows without
    a stamp are merged as one day without a start.
    """
    keys = group_keys(level)
    latest = rows.agg(F.max(utc_day("timestamp"))).first()[0]
    age = F.date_diff(F.lit(latest).cast("date"), utc_day("timestamp"))
    grain = F.when(age < single_days, "batch").when(age < single_days + hourly_days, "hour").otherwise("day")
    counted = counted_writes(rows, level).withColumn("grain", grain)
    prefix = "campaign" if level == "campaign" else "ad"
    single = counted.where("grain = 'batch'").select(
        "grain", F.col("timestamp").alias("period_start"), *keys,
        *[F.col(f"{prefix}_{m}").alias(m) for m in ("clicks", "impressions", "interactions")],
        F.col(f"{prefix}_cost").cast(CENTS).alias("cost_exact"),
    )
    start = F.when(F.col("grain") == "hour", hour_start("timestamp")).otherwise(bucket_start("timestamp", 86400))
    merged = counted.where("grain <> 'batch'").groupBy("grain", start.alias("period_start"), *keys).agg(*_sums(prefix))
    return single.unionByName(merged).select(
        "grain", "period_start", *keys, "clicks", "impressions", "interactions",
        F.col("cost_exact").cast("double").alias("cost"),
        M.ctr_percent("clicks", "interactions").alias("ctr"),
    )


def cumulative_spend(rows: DataFrame) -> DataFrame:
    """Daily spend and clicks per campaign with the running spend to date."""
    counted = counted_writes(rows, "campaign").where(F.col("campaign_id").isNotNull())
    daily = counted.groupBy("campaign_id", utc_day("timestamp").alias("day")).agg(
        F.sum("campaign_clicks").alias("daily_clicks"),
        F.coalesce(F.sum(F.col("campaign_cost").cast(CENTS)), F.lit(0)).alias("cost_exact"),
    )
    # One row per campaign and day: the running sum never sees raw rows.
    to_date = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "campaign_id",
        "day",
        "daily_clicks",
        F.col("cost_exact").cast("double").alias("daily_cost"),
        F.sum("cost_exact").over(to_date).cast("double").alias("cumulative_cost"),
    )


def day_over_day_ctr(rows: DataFrame) -> DataFrame:
    """Each campaign's daily CTR next to the previous calendar day's."""
    counted = counted_writes(rows, "campaign").where(F.col("campaign_id").isNotNull())
    daily = counted.groupBy("campaign_id", utc_day("timestamp").alias("day")).agg(
        F.sum("campaign_clicks").alias("c"), F.sum("campaign_interactions").alias("n")
    ).withColumn("ctr", M.ctr_percent("c", "n"))
    previous = daily.select(
        "campaign_id", F.date_add("day", 1).alias("day"), F.col("ctr").alias("prev_ctr")
    )
    return daily.join(previous, ["campaign_id", "day"], "left").select(
        "campaign_id", "day", "ctr", "prev_ctr", (F.col("ctr") - F.col("prev_ctr")).alias("ctr_change")
    )


def history_gaps(rows: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Consecutive write times of a stream more than ``threshold_seconds`` apart."""
    stamped = rows.where(F.col("pipeline_id").isNotNull()).select(
        "pipeline_id", F.unix_micros("timestamp").alias("us")
    )
    pairs = consecutive_pairs(stamped, ["pipeline_id"], "us", 86_400 * 1_000_000)
    gap_us = F.col("next_value") - F.col("prev_value")
    return pairs.where(gap_us > threshold_seconds * 1_000_000).select(
        "pipeline_id",
        F.timestamp_micros("prev_value").alias("gap_start"),
        F.timestamp_micros("next_value").alias("gap_end"),
        F.floor(gap_us / 1_000_000).cast("bigint").alias("gap_seconds"),
    )


def run_summary(rows: DataFrame) -> DataFrame:
    """Per writing stream: time span, batches, batch-id range, replayed batches, rows."""
    tracked = rows.where(F.col("pipeline_id").isNotNull())
    per_group = tracked.groupBy("pipeline_id", "batch_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    stamps = tracked.groupBy("pipeline_id", "batch_id").agg(
        F.count_distinct("timestamp").alias("stamps"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.count(F.lit(1)).alias("rows"),
    )
    repeats = per_group.groupBy("pipeline_id", "batch_id").agg(F.max("copies").alias("max_copies"))
    per_batch = stamps.join(
        repeats, on=[stamps.pipeline_id == repeats.pipeline_id, stamps.batch_id.eqNullSafe(repeats.batch_id)]
    ).select(stamps["*"], repeats["max_copies"])
    replayed = F.col("batch_id").isNotNull() & ((F.col("stamps") > 1) | (F.col("max_copies") > 1))
    return per_batch.groupBy("pipeline_id").agg(
        F.min("lo").alias("first_write"),
        F.max("hi").alias("last_write"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("min_batch_id"),
        F.max("batch_id").alias("max_batch_id"),
        F.count_if(replayed).alias("replayed_batches"),
        F.sum("rows").alias("rows"),
    )


def duplicate_batches(rows: DataFrame, level: str, table_name: str) -> DataFrame:
    """Stored batches in which some group has more than one row."""
    keys = ["pipeline_id", "batch_id"]
    tracked = rows.where(F.col("pipeline_id").isNotNull() & F.col("batch_id").isNotNull())
    per_group = tracked.groupBy(*keys, *group_keys(level)).agg(F.count(F.lit(1)).alias("copies"))
    groups = per_group.groupBy(*keys).agg(
        F.sum("copies").alias("rows"), F.count_if(F.col("copies") > 1).alias("duplicated_groups")
    )
    stamps = tracked.groupBy(*keys).agg(F.count_distinct("timestamp").alias("stamps"))
    return groups.where(F.col("duplicated_groups") > 0).join(stamps, keys).select(
        F.lit(table_name).alias("table_name"), *keys, "rows", "duplicated_groups", "stamps"
    )


def reconcile(campaign_rows: DataFrame, ad_rows: DataFrame) -> DataFrame:
    """Batches where a campaign's stored row disagrees with the sum of its ad rows."""
    keys = ["pipeline_id", "batch_id", "campaign_id"]
    camp = counted_writes(campaign_rows.where(F.col("batch_id").isNotNull()), "campaign").where(
        F.col("pipeline_id").isNotNull()
    ).groupBy(*keys).agg(
        F.sum("campaign_clicks").alias("campaign_clicks"),
        F.sum("campaign_impressions").alias("campaign_impressions"),
    )
    ads = counted_writes(ad_rows.where(F.col("batch_id").isNotNull()), "ad").where(
        F.col("pipeline_id").isNotNull()
    ).groupBy(*keys).agg(
        F.sum("ad_clicks").alias("ad_clicks"), F.sum("ad_impressions").alias("ad_impressions")
    )
    c, a = camp.alias("c"), ads.alias("a")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    joined = c.join(a, cond, "full_outer")
    has_c = F.col("c.pipeline_id").isNotNull()
    has_a = F.col("a.pipeline_id").isNotNull()
    out = joined.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"a.{k}")).alias(k) if k != "campaign_id"
          else F.when(has_c, F.col("c.campaign_id")).otherwise(F.col("a.campaign_id")).alias(k)
          for k in keys],
        F.coalesce("c.campaign_clicks", F.lit(0)).alias("campaign_clicks"),
        F.coalesce("a.ad_clicks", F.lit(0)).alias("ad_clicks"),
        F.coalesce("c.campaign_impressions", F.lit(0)).alias("campaign_impressions"),
        F.coalesce("a.ad_impressions", F.lit(0)).alias("ad_impressions"),
        F.when(has_c & ~has_a, F.lit("no_ad_rows"))
        .when(has_a & ~has_c, F.lit("no_campaign_row"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )
    differs = (F.col("campaign_clicks") != F.col("ad_clicks")) | (
        F.col("campaign_impressions") != F.col("ad_impressions")
    )
    return out.where(differs | (F.col("status") != "mismatch")).select(
        *keys,
        F.col("campaign_clicks").cast("bigint").alias("campaign_clicks"),
        F.col("ad_clicks").cast("bigint").alias("ad_clicks"),
        F.col("campaign_impressions").cast("bigint").alias("campaign_impressions"),
        F.col("ad_impressions").cast("bigint").alias("ad_impressions"),
        "status",
    )
