"""Jobs over the stored metric history: totals, trends, replay cleanup and stream health."""

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.timebuckets import parse_duration_seconds
from adlens.operators import history
from adlens.plans.event_sql import ctr_sql
from adlens.sources import tables


def _campaign_rows(spark, base_dir):
    return tables.read_table(spark, base_dir, tables.CAMPAIGN_HISTORY)


def _ad_rows(spark, base_dir):
    return tables.read_table(spark, base_dir, tables.AD_HISTORY)


def _copy_order(prefix: str) -> str:
    """Earliest stamp first; equal stamps are ordered by their measures, as the jobs do."""
    cols = ["timestamp"] + [f"{prefix}_{m}" for m in ("clicks", "impressions", "cost", "interactions", "ctr")]
    return ", ".join(f'"{c}" ASC NULLS FIRST' for c in cols)


def _counted_sql(table: str, keys: str) -> str:
    prefix = "campaign" if table.startswith("campaign") else "ad"
    return f"""
counted AS (
  SELECT * FROM {table} WHERE pipeline_id IS NULL OR batch_id IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, batch_id, {keys}
                                 ORDER BY {_copy_order(prefix)}) AS rn
    FROM {table} WHERE pipeline_id IS NOT NULL AND batch_id IS NOT NULL) WHERE rn = 1
)"""


def campaign_totals(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Totals and aggregate CTR per campaign over ``[start, end)`` of the stored history."""
    return history.totals(_campaign_rows(spark, base_dir), "campaign", start, end)


CAMPAIGN_TOTALS_SQL = "WITH " + _counted_sql("campaign_metric_rows", "campaign_id") + f"""
, sums AS (
  SELECT campaign_id, sum(campaign_clicks) AS c, sum(campaign_impressions) AS i,
         sum(campaign_interactions) AS n, sum(CAST(campaign_cost AS DECIMAL(18,2))) AS cost
  FROM counted GROUP BY campaign_id
)
SELECT campaign_id, CAST(c AS BIGINT) AS total_clicks, CAST(i AS BIGINT) AS total_impressions,
       CAST(n AS BIGINT) AS total_interactions, CAST(cost AS DOUBLE) AS total_cost,
       {ctr_sql('c', 'n')} AS aggregate_ctr
FROM sums
"""


def ad_totals(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Totals and aggregate CTR per ad over ``[start, end)`` of the stored history."""
    return history.totals(_ad_rows(spark, base_dir), "ad", start, end)


AD_TOTALS_SQL = "WITH " + _counted_sql("ad_metric_rows", "campaign_id, ad_id") + f"""
, sums AS (
  SELECT campaign_id, ad_id, sum(ad_clicks) AS c, sum(ad_impressions) AS i,
         sum(ad_interactions) AS n, sum(CAST(ad_cost AS DECIMAL(18,2))) AS cost
  FROM counted GROUP BY campaign_id, ad_id
)
SELECT campaign_id, ad_id, CAST(c AS BIGINT) AS total_clicks, CAST(i AS BIGINT) AS total_impressions,
       CAST(n AS BIGINT) AS total_interactions, CAST(cost AS DOUBLE) AS total_cost,
       {ctr_sql('c', 'n')} AS aggregate_ctr
FROM sums
"""


def ad_trend(spark: SparkSession, base_dir: str, bucket="1 hour") -> DataFrame:
    """CTR and cost per ad in fixed time buckets of the stored history."""
    out = history.trend(_ad_rows(spark, base_dir), "ad", parse_duration_seconds(bucket))
    return out.select("bucket_start", "campaign_id", "ad_id", "clicks", "interactions", "cost", "ctr")


AD_TREND_SQL = "WITH " + _counted_sql("ad_metric_rows", "campaign_id, ad_id") + f"""
, sums AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS bucket_start, campaign_id, ad_id,
         sum(ad_clicks) AS c, sum(ad_interactions) AS n, sum(CAST(ad_cost AS DECIMAL(18,2))) AS cost
  FROM counted GROUP BY 1, 2, 3
)
SELECT bucket_start, campaign_id, ad_id, CAST(c AS BIGINT) AS clicks, CAST(n AS BIGINT) AS interactions,
       CAST(cost AS DOUBLE) AS cost, {ctr_sql('c', 'n')} AS ctr
FROM sums
"""


def campaign_trend(spark: SparkSession, base_dir: str, bucket="1 hour") -> DataFrame:
    """Campaign measures in fixed time buckets of the stored history."""
    return history.trend(_campaign_rows(spark, base_dir), "campaign", parse_duration_seconds(bucket))


CAMPAIGN_TREND_SQL = "WITH " + _counted_sql("campaign_metric_rows", "campaign_id") + f"""
, sums AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS bucket_start, campaign_id,
         sum(campaign_clicks) AS c, sum(campaign_impressions) AS i, sum(campaign_interactions) AS n,
         sum(CAST(campaign_cost AS DECIMAL(18,2))) AS cost
  FROM counted GROUP BY 1, 2
)
SELECT bucket_start, campaign_id, CAST(c AS BIGINT) AS clicks, CAST(i AS BIGINT) AS impressions,
       CAST(n AS BIGINT) AS interactions, CAST(cost AS DOUBLE) AS cost, {ctr_sql('c', 'n')} AS ctr
FROM sums
"""


def dedup_metric_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored campaign history with replayed writes collapsed to their first copy, as a new table."""
    out = tables.new_work_dir(spark, "dedup_metric_history")
    write_dedup_metric_history(spark, base_dir, out)
    return spark.read.parquet(out)


def write_dedup_metric_history(spark: SparkSession, base_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Write the deduplicated campaign history as a new Parquet table (``mode`` as in Spark's writer)."""
    history.counted_writes(_campaign_rows(spark, base_dir), "campaign").write.mode(mode).parquet(out_path)


DEDUP_METRIC_HISTORY_SQL = "WITH " + _counted_sql("campaign_metric_rows", "campaign_id") + """
SELECT * FROM counted
"""


def reconcile_campaign_ad_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored batches where a campaign row and the sum of its ad rows disagree."""
    return history.reconcile(_campaign_rows(spark, base_dir), _ad_rows(spark, base_dir))


RECONCILE_CAMPAIGN_AD_HISTORY_SQL = f"""
WITH c0 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, batch_id, campaign_id
                                 ORDER BY {_copy_order("campaign")}) AS rn
    FROM campaign_metric_rows WHERE pipeline_id IS NOT NULL AND batch_id IS NOT NULL) WHERE rn = 1
), a0 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, batch_id, campaign_id, ad_id
                                 ORDER BY {_copy_order("ad")}) AS rn
    FROM ad_metric_rows WHERE pipeline_id IS NOT NULL AND batch_id IS NOT NULL) WHERE rn = 1
), a AS (
  SELECT pipeline_id, batch_id, campaign_id, sum(ad_clicks) AS ad_clicks, sum(ad_impressions) AS ad_impressions
  FROM a0 GROUP BY 1, 2, 3
), j AS (
  SELECT coalesce(c0.pipeline_id, a.pipeline_id) AS pipeline_id, coalesce(c0.batch_id, a.batch_id) AS batch_id,
         CASE WHEN c0.pipeline_id IS NOT NULL THEN c0.campaign_id ELSE a.campaign_id END AS campaign_id,
         CAST(coalesce(c0.campaign_clicks, 0) AS BIGINT) AS campaign_clicks,
         CAST(coalesce(a.ad_clicks, 0) AS BIGINT) AS ad_clicks,
         CAST(coalesce(c0.campaign_impressions, 0) AS BIGINT) AS campaign_impressions,
         CAST(coalesce(a.ad_impressions, 0) AS BIGINT) AS ad_impressions,
         CASE WHEN a.pipeline_id IS NULL THEN 'no_ad_rows'
              WHEN c0.pipeline_id IS NULL THEN 'no_campaign_row' ELSE 'mismatch' END AS status
  FROM c0 FULL OUTER JOIN a
    ON c0.pipeline_id = a.pipeline_id AND c0.batch_id = a.batch_id
   AND c0.campaign_id IS NOT DISTINCT FROM a.campaign_id
)
SELECT * FROM j
WHERE status <> 'mismatch' OR campaign_clicks <> ad_clicks OR campaign_impressions <> ad_impressions
"""


def stream_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writing stream: time span, batches, batch-id range, replayed batches and rows."""
    return history.run_summary(_campaign_rows(spark, base_dir))


STREAM_RUN_SUMMARY_SQL = """
WITH t AS (SELECT * FROM campaign_metric_rows WHERE pipeline_id IS NOT NULL),
per_batch AS (
  SELECT pipeline_id, batch_id, count(DISTINCT "timestamp") AS stamps,
         max(copies) AS max_copies
  FROM (SELECT pipeline_id, batch_id, "timestamp",
               count(*) OVER (PARTITION BY pipeline_id, batch_id, campaign_id) AS copies FROM t)
  GROUP BY 1, 2
)
SELECT t.pipeline_id, min("timestamp") AS first_write, max("timestamp") AS last_write,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS min_batch_id, max(batch_id) AS max_batch_id,
       (SELECT count(*) FROM per_batch p WHERE p.pipeline_id = t.pipeline_id AND p.batch_id IS NOT NULL
          AND (p.stamps > 1 OR p.max_copies > 1)) AS replayed_batches,
       count(*) AS rows
FROM t GROUP BY t.pipeline_id
"""


def cumulative_campaign_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend per campaign and its running total, from the stored history."""
    return history.cumulative_spend(_campaign_rows(spark, base_dir))


CUMULATIVE_CAMPAIGN_SPEND_SQL = "WITH " + _counted_sql("campaign_metric_rows", "campaign_id") + """
, daily AS (
  SELECT campaign_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         CAST(sum(campaign_clicks) AS BIGINT) AS daily_clicks,
         coalesce(sum(CAST(campaign_cost AS DECIMAL(18,2))), 0) AS cost
  FROM counted WHERE campaign_id IS NOT NULL GROUP BY 1, 2
)
SELECT campaign_id, day, daily_clicks, CAST(cost AS DOUBLE) AS daily_cost,
       CAST(sum(cost) OVER (PARTITION BY campaign_id ORDER BY day) AS DOUBLE) AS cumulative_cost
FROM daily
"""


def history_gap_report(spark: SparkSession, base_dir: str, threshold_seconds: int = 60) -> DataFrame:
    """Periods longer than the threshold in which a writing stream stored nothing."""
    return history.history_gaps(_campaign_rows(spark, base_dir), threshold_seconds)


HISTORY_GAP_REPORT_SQL = """
WITH s AS (SELECT DISTINCT pipeline_id, "timestamp" FROM campaign_metric_rows WHERE pipeline_id IS NOT NULL),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY pipeline_id ORDER BY "timestamp") AS nxt FROM s)
SELECT pipeline_id, "timestamp" AS gap_start, nxt AS gap_end,
       CAST(floor((epoch_us(nxt) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS gap_seconds
FROM n WHERE epoch_us(nxt) - epoch_us("timestamp") > 60000000
"""


def day_over_day_ctr_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's daily CTR next to the previous day's, with the change."""
    return history.day_over_day_ctr(_campaign_rows(spark, base_dir))


DAY_OVER_DAY_CTR_CHANGE_SQL = "WITH " + _counted_sql("campaign_metric_rows", "campaign_id") + f"""
, daily AS (
  SELECT campaign_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         sum(campaign_clicks) AS c, sum(campaign_interactions) AS n
  FROM counted WHERE campaign_id IS NOT NULL GROUP BY 1, 2
), r AS (SELECT campaign_id, day, {ctr_sql('c', 'n')} AS ctr FROM daily)
SELECT r.campaign_id, r.day, r.ctr, p.ctr AS prev_ctr, r.ctr - p.ctr AS ctr_change
FROM r LEFT JOIN r p ON p.campaign_id = r.campaign_id AND p.day = r.day - INTERVAL 1 DAY
"""


def duplicate_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored batches written more than once, in either history table."""
    return history.duplicate_batches(_campaign_rows(spark, base_dir), "campaign", "campaign").unionByName(
        history.duplicate_batches(_ad_rows(spark, base_dir), "ad", "ad")
    )


DUPLICATE_BATCH_REPORT_SQL = """
WITH c AS (
  SELECT pipeline_id, batch_id, campaign_id, "timestamp",
         count(*) OVER (PARTITION BY pipeline_id, batch_id, campaign_id) AS copies
  FROM campaign_metric_rows WHERE pipeline_id IS NOT NULL AND batch_id IS NOT NULL
), a AS (
  SELECT pipeline_id, batch_id, campaign_id, ad_id, "timestamp",
         count(*) OVER (PARTITION BY pipeline_id, batch_id, campaign_id, ad_id) AS copies
  FROM ad_metric_rows WHERE pipeline_id IS NOT NULL AND batch_id IS NOT NULL
)
SELECT 'campaign' AS table_name, pipeline_id, batch_id, count(*) AS rows,
       count(DISTINCT CASE WHEN copies > 1 THEN coalesce(campaign_id, '<null>') END) AS duplicated_groups,
       count(DISTINCT "timestamp") AS stamps
FROM c GROUP BY 2, 3 HAVING max(copies) > 1
UNION ALL
SELECT 'ad', pipeline_id, batch_id, count(*),
       count(DISTINCT CASE WHEN copies > 1 THEN coalesce(campaign_id, '<null>') || '|' || coalesce(ad_id, '<null>') END),
       count(DISTINCT "timestamp")
FROM a GROUP BY 2, 3 HAVING max(copies) > 1
"""


def downsample_metric_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The campaign history thinned out for dashboards: recent rows single, older ones by hour and then by day.

    Writes the thinned campaign and ad histories below the shared work folder and
    returns the first.
    """
    out = tables.new_work_dir(spark, "thinned-history")
    for level, rows in (("campaign", _campaign_rows(spark, base_dir)), ("ad", _ad_rows(spark, base_dir))):
        history.thinned(rows, level).write.parquet(f"{out}/{level}_metric_history")
    return spark.read.parquet(f"{out}/campaign_metric_history")


DOWNSAMPLE_METRIC_HISTORY_SQL = "WITH " + _counted_sql("campaign_metric_rows", "campaign_id") + f"""
, aged AS (
  SELECT *, epoch("timestamp") AS s,
         (SELECT floor(epoch(max("timestamp")) / 86400) FROM campaign_metric_rows) - floor(epoch("timestamp") / 86400) AS age,
         row_number() OVER () AS row
  FROM counted
), placed AS (
  SELECT *, CASE WHEN age < 2 THEN 'batch' WHEN age < 14 THEN 'hour' ELSE 'day' END AS grain,
         CASE WHEN age < 2 THEN "timestamp" WHEN age < 14 THEN to_timestamp(floor(s / 3600) * 3600)
              ELSE to_timestamp(floor(s / 86400) * 86400) END AS period_start
  FROM aged
), sums AS (
  SELECT grain, period_start, campaign_id, sum(campaign_clicks) AS c, sum(campaign_impressions) AS i,
         sum(campaign_interactions) AS n, sum(CAST(campaign_cost AS DECIMAL(18,2))) AS cost
  FROM placed GROUP BY grain, period_start, campaign_id, CASE WHEN grain = 'batch' THEN row END
)
SELECT grain, period_start, campaign_id, CAST(c AS BIGINT) AS clicks, CAST(i AS BIGINT) AS impressions,
       CAST(n AS BIGINT) AS interactions, CAST(cost AS DOUBLE) AS cost, {ctr_sql('c', 'n')} AS ctr
FROM sums
"""
