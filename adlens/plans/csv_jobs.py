"""Jobs on event CSV rows: metrics, validated loading, pricing, publishing and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.parsing import cast_cost_trimmed
from adlens.operators import csv_events, decode, metrics
from adlens.plans.event_sql import WITH_EVENTS, ctr_sql
from adlens.sources import csv_files, tables

_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"

# The CSV rows without repeated header lines, with the cost parsed after trimming.
_CSV_EVENTS_SQL = f"""
WITH csv_events AS (
  SELECT event_id, event_type, user_id, ad_id, campaign_id,
         CASE WHEN regexp_full_match(trim(cost_per_click), '{_NUMBER}')
              THEN TRY_CAST(trim(cost_per_click) AS DECIMAL(18,6)) END AS cost_per_click
  FROM ad_event_csv
  WHERE NOT coalesce(event_id = 'event_id' AND event_type = 'event_type' AND user_id = 'user_id'
                     AND ad_id = 'ad_id' AND campaign_id = 'campaign_id'
                     AND cost_per_click = 'cost_per_click', false)
)"""


def _csv_rows(spark, base_dir):
    return tables.read_table(spark, base_dir, tables.EVENT_CSV)


def batch_metrics_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, impressions, cost, interactions and CTR per campaign over all CSV rows.

    Writes the campaign table and the ad table below the shared work folder and
    returns the first.
    """
    out = tables.new_work_dir(spark, "batch_metrics_from_csv")
    _write_metrics(_csv_rows(spark, base_dir), out, "errorifexists")
    return spark.read.parquet(f"{out}/campaign_metrics")


def write_batch_metrics_from_csv(spark: SparkSession, csv_path: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Read event CSV files by header and write campaign and ad metrics tables below ``out_dir``.

    The per-ad partial sums are computed once and checkpointed; the campaign
    table is rolled up from them.
    """
    _write_metrics(csv_files.read_events_csv(spark, csv_path), out_dir, mode)


def _write_metrics(rows: DataFrame, out_dir: str, mode: str) -> None:
    events = csv_events.csv_events(rows)
    partials = metrics.ad_partials(events).checkpoint()
    metrics.campaign_from_ad_partials(partials).write.mode(mode).parquet(f"{out_dir}/campaign_metrics")
    metrics.ad_from_ad_partials(partials).write.mode(mode).parquet(f"{out_dir}/ad_metrics")


BATCH_METRICS_FROM_CSV_SQL = _CSV_EVENTS_SQL + f"""
, sums AS (
  SELECT campaign_id, count(*) FILTER (WHERE event_type = 'click') AS c,
         count(*) FILTER (WHERE event_type = 'impression') AS i,
         sum(CASE WHEN event_type = 'click' THEN cost_per_click ELSE 0 END) AS spend
  FROM csv_events GROUP BY campaign_id
)
SELECT campaign_id, c AS campaign_clicks, i AS campaign_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS campaign_cost, c + i AS campaign_interactions,
       {ctr_sql('c', 'c + i')} AS campaign_ctr
FROM sums
"""


def load_event_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid CSV rows as a typed table.

    Writes them and the quarantined rows to two tables below the shared work
    folder and returns the first.
    """
    out = tables.new_work_dir(spark, "load_event_csv")
    _write_loaded(_csv_rows(spark, base_dir), f"{out}/valid", f"{out}/quarantine", "errorifexists")
    return spark.read.parquet(f"{out}/valid")


def write_loaded_event_csv(
    spark: SparkSession, csv_path: str, valid_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> None:
    """Load CSV files: typed valid rows to ``valid_path``, the rest unchanged with a reason to ``quarantine_path``.

    Every input row lands in exactly one of the two tables.
    """
    _write_loaded(csv_files.read_events_csv(spark, csv_path), valid_path, quarantine_path, mode)


def _write_loaded(rows: DataFrame, valid_path: str, quarantine_path: str, mode: str) -> None:
    checked = csv_events.csv_row_reasons(rows).checkpoint()
    csv_events.valid_csv_events(checked).write.mode(mode).parquet(valid_path)
    checked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)


LOAD_EVENT_CSV_SQL = f"""
SELECT event_id, event_type, user_id, ad_id, campaign_id,
       CASE WHEN event_type = 'click' THEN TRY_CAST(trim(cost_per_click) AS DECIMAL(18,6)) END AS cost_per_click
FROM ad_event_csv
WHERE NOT coalesce(event_id = 'event_id' AND event_type = 'event_type' AND user_id = 'user_id'
                   AND ad_id = 'ad_id' AND campaign_id = 'campaign_id'
                   AND cost_per_click = 'cost_per_click', false)
  AND coalesce(event_id, '') <> '' AND coalesce(event_type, '') <> '' AND coalesce(user_id, '') <> ''
  AND coalesce(ad_id, '') <> '' AND coalesce(campaign_id, '') <> ''
  AND event_type IN ('click', 'impression')
  AND ((event_type = 'click' AND regexp_full_match(trim(cost_per_click), '{_NUMBER}')
        AND TRY_CAST(trim(cost_per_click) AS DECIMAL(18,6)) IS NOT NULL)
       OR (event_type = 'impression' AND coalesce(cost_per_click, '') = ''))
"""


def price_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV events matched to their catalog ad, clicks priced at the ad's CPC."""
    return csv_events.price_events(_csv_rows(spark, base_dir), tables.read_table(spark, base_dir, tables.AD_CATALOG))


PRICE_EVENTS_SQL = """
SELECT e.event_id, e.event_type, e.user_id, e.ad_id, e.campaign_id, c.cpc AS catalog_cpc,
       CASE WHEN e.event_type = 'click' THEN c.cpc END AS priced_cost, c.ctr AS click_probability
FROM ad_event_csv e JOIN ad_catalog c ON e.ad_id = c.ad_id AND e.campaign_id = c.campaign_id
"""


def publish_events_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records (key, value) for every CSV row, stamped with the publish time.

    The records are written to a folder that stands in for the topic, and read
    back. ``publish_csv_to_kafka`` writes to a real one.
    """
    rows = _csv_rows(spark, base_dir).withColumn(
        "cost_per_click", cast_cost_trimmed("cost_per_click")
    )
    stamped = csv_events.stamp_ingest_time(rows)
    topic = tables.new_work_dir(spark, "publish_events_to_topic")
    csv_events.encode_messages(stamped, timestamp=F.col("publish_time")).write.parquet(topic)
    return spark.read.parquet(topic)


def publish_csv_to_kafka(spark: SparkSession, csv_path: str, servers: str, topic: str) -> None:
    """Read event CSV files and publish them to a Kafka topic keyed by campaign."""
    from adlens.sources.kafka import write_kafka

    rows = csv_files.read_events_csv(spark, csv_path).withColumn(
        "cost_per_click", cast_cost_trimmed("cost_per_click")
    )
    write_kafka(csv_events.encode_messages(rows), servers, topic)


def export_events_csv(spark: SparkSession, base_dir: str, out_path: str = None, replace: bool = False) -> DataFrame:
    """Write decoded topic events to a CSV folder with a header and read it back.

    Without ``out_path`` the folder is a fresh one below the shared work
    folder; ``replace=True`` replaces an existing folder at ``out_path``.
    """
    if out_path is None:
        out_path = tables.new_work_dir(spark, "export_events_csv")
    events = decode.decode_records(tables.read_table(spark, base_dir, tables.TOPIC_RECORDS))
    text = events.withColumn("cost_per_click", F.col("cost_per_click").cast("string"))
    csv_files.write_events_csv(text, out_path, mode="overwrite" if replace else "errorifexists")
    return csv_files.read_csv_text(spark, out_path)


EXPORT_EVENTS_CSV_SQL = WITH_EVENTS + """
SELECT nullif(event_id, '') AS event_id, nullif(event_type, '') AS event_type, nullif(user_id, '') AS user_id,
       nullif(ad_id, '') AS ad_id, nullif(campaign_id, '') AS campaign_id,
       CAST(cost_per_click AS VARCHAR) AS cost_per_click
FROM events
"""
