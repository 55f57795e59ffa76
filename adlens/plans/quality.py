"""Data-quality jobs: record validation, catalog agreement, duplicates, gaps and skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import decode, quality
from adlens.plans.event_sql import WITH_EVENTS
from adlens.plans.topic_metrics import topic_events
from adlens.sources import tables


def _catalog(spark, base_dir):
    return tables.read_table(spark, base_dir, tables.AD_CATALOG)


def validate_event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's position with the first rule it breaks, or 'ok'.

    Writes the clean and the quarantined records to two tables below the shared
    work folder and reads the positions from both.
    """
    out = tables.new_work_dir(spark, "validate_event_records")
    write_validated_records(spark, base_dir, f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean").select("partition", "offset", F.lit("ok").alias("reason"))
    return clean.union(spark.read.parquet(f"{out}/quarantine").select("partition", "offset", "reason"))


def write_validated_records(
    spark: SparkSession, base_dir: str, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> None:
    """Write records that pass to ``clean_path`` and the rest, unchanged, with their reason to ``quarantine_path``.

    The reasons are computed once and stored in a checkpoint so both outputs
    come from the same pass.
    """
    records = tables.read_table(spark, base_dir, tables.TOPIC_RECORDS)
    checked = quality.record_reasons(decode.parse_records(records), _catalog(spark, base_dir))
    tagged = checked.select(
        "key", "value", "topic", "partition", "offset",
        F.col("arrival_time").alias("timestamp"), "timestampType", "reason",
    ).checkpoint()
    tagged.where(F.col("reason") == "ok").drop("reason").write.mode(mode).parquet(clean_path)
    tagged.where(F.col("reason") != "ok").write.mode(mode).parquet(quarantine_path)


VALIDATE_EVENT_RECORDS_SQL = WITH_EVENTS + """
SELECT e."partition", e."offset", CASE
  WHEN NOT is_object THEN 'malformed'
  WHEN e.event_id IS NULL OR e.event_type IS NULL OR e.campaign_id IS NULL OR e.ad_id IS NULL
    THEN 'missing_field'
  WHEN e.event_time IS NULL THEN 'bad_timestamp'
  WHEN e.event_type NOT IN ('click', 'impression') THEN 'bad_event_type'
  WHEN (e.event_type = 'click' AND e.cost_per_click IS NULL)
    OR (e.event_type = 'impression' AND e.cost_text IS NOT NULL) THEN 'bad_cost'
  WHEN c.ad_id IS NULL THEN 'unknown_ad'
  WHEN e.key IS NOT NULL AND e.key <> encode(e.campaign_id) THEN 'key_mismatch'
  ELSE 'ok' END AS reason
FROM events e
LEFT JOIN (SELECT DISTINCT ad_id, campaign_id FROM ad_catalog) c
  ON e.ad_id = c.ad_id AND e.campaign_id = c.campaign_id
"""


def orphan_ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads named in events that the catalog does not list under that campaign."""
    return quality.orphan_ad_events(topic_events(spark, base_dir), _catalog(spark, base_dir))


ORPHAN_AD_EVENTS_SQL = WITH_EVENTS + """
, per_ad AS (
  SELECT campaign_id, ad_id, count(*) AS records FROM events WHERE ad_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.campaign_id, p.ad_id, p.records,
       p.ad_id IN (SELECT ad_id FROM ad_catalog) AS in_catalog
FROM per_ad p
WHERE NOT EXISTS (SELECT 1 FROM ad_catalog c WHERE c.ad_id = p.ad_id AND c.campaign_id = p.campaign_id)
"""


def key_value_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose key does not match the campaign id inside the message."""
    return quality.key_value_mismatch(topic_events(spark, base_dir))


KEY_VALUE_MISMATCH_SQL = WITH_EVENTS + """
SELECT "partition", "offset", decode(key) AS key_text, campaign_id FROM events
WHERE decode(key) IS DISTINCT FROM campaign_id
"""


def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids seen in more than one record."""
    return quality.duplicate_event_report(topic_events(spark, base_dir))


DUPLICATE_EVENT_REPORT_SQL = WITH_EVENTS + """
SELECT event_id, count(*) AS records,
       count(DISTINCT CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)) AS positions,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       count(DISTINCT value) AS distinct_values
FROM events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return quality.offset_gap_report(tables.read_table(spark, base_dir, tables.TOPIC_RECORDS))


OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM ad_event_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" AS after_offset, nxt AS before_offset, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic partition, share of the table, key spread and dominant key."""
    return quality.partition_skew_report(tables.read_table(spark, base_dir, tables.TOPIC_RECORDS))


PARTITION_SKEW_REPORT_SQL = """
WITH pk AS (
  SELECT topic, "partition", decode(key) AS k, count(*) AS n FROM ad_event_records GROUP BY ALL
), per AS (
  SELECT topic, "partition", sum(n) AS records, count(k) AS distinct_keys,
         coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
         (list(k ORDER BY n DESC, k ASC) FILTER (WHERE k IS NOT NULL))[1] AS top_key,
         (list(n ORDER BY n DESC, k ASC) FILTER (WHERE k IS NOT NULL))[1] AS top_key_records
  FROM pk GROUP BY topic, "partition"
)
SELECT topic, "partition", CAST(records AS BIGINT) AS records,
       records / (SELECT count(*) FROM ad_event_records) AS share,
       distinct_keys, CAST(null_keys AS BIGINT) AS null_keys, top_key, top_key_records
FROM per
"""


def event_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per raw event type text in the topic and in the CSV files."""
    return quality.event_type_profile(
        topic_events(spark, base_dir), tables.read_table(spark, base_dir, tables.EVENT_CSV)
    )


EVENT_TYPE_PROFILE_SQL = WITH_EVENTS + """
, both_sources AS (
  SELECT 'topic' AS source, event_type FROM events
  UNION ALL SELECT 'csv' AS source, event_type FROM ad_event_csv
)
SELECT source, event_type, count(*) AS records,
       CASE event_type WHEN 'click' THEN 'click' WHEN 'impression' THEN 'impression' END AS counted_as
FROM both_sources GROUP BY 1, 2
"""


def catalog_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows with impossible prices or probabilities, malformed or repeated ids."""
    return quality.catalog_validation(_catalog(spark, base_dir))


CATALOG_VALIDATION_SQL = """
SELECT ad_id, campaign_id, 'cpc' AS rule FROM ad_catalog WHERE cpc IS NULL OR cpc <= 0
UNION ALL
SELECT ad_id, campaign_id, 'ctr' FROM ad_catalog WHERE ctr IS NULL OR isnan(ctr) OR ctr < 0 OR ctr > 1
UNION ALL
SELECT ad_id, campaign_id, 'ad_id' FROM ad_catalog
WHERE NOT coalesce(starts_with(ad_id, 'ad_' || campaign_id || '_')
                   AND regexp_full_match(substr(ad_id, length('ad_' || campaign_id || '_') + 1), '[0-9]+'),
                   false)
UNION ALL
SELECT ad_id, campaign_id, 'duplicate' FROM ad_catalog
WHERE ad_id IN (SELECT ad_id FROM ad_catalog GROUP BY ad_id HAVING count(*) > 1)
"""


def cost_mismatch_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog ad: clicks with a missing or wrong reported cost, and reported vs catalog cost."""
    return quality.cost_mismatch_clicks(topic_events(spark, base_dir), _catalog(spark, base_dir))


COST_MISMATCH_CLICKS_SQL = WITH_EVENTS + """
SELECT e.campaign_id, e.ad_id, count(*) AS clicks,
       count(*) FILTER (WHERE e.cost_per_click IS NULL) AS missing_cost,
       count(*) FILTER (WHERE e.cost_per_click IS NOT NULL AND e.cost_per_click <> c.cpc) AS wrong_cost,
       CAST(coalesce(sum(e.cost_per_click), 0) AS DECIMAL(38,6)) AS reported_cost,
       CAST(count(*) * c.cpc AS DECIMAL(38,6)) AS catalog_cost
FROM events e JOIN ad_catalog c ON e.ad_id = c.ad_id AND e.campaign_id = c.campaign_id
WHERE e.event_type = 'click'
GROUP BY e.campaign_id, e.ad_id, c.cpc
"""


def ad_ctr_vs_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed CTR per catalog ad against the catalog's stated click probability."""
    return quality.ad_ctr_vs_catalog(topic_events(spark, base_dir), _catalog(spark, base_dir))


AD_CTR_VS_CATALOG_SQL = WITH_EVENTS + """
, per_ad AS (
  SELECT campaign_id, ad_id, count(*) FILTER (WHERE event_type = 'click') AS c,
         count(*) FILTER (WHERE event_type = 'impression') AS i
  FROM events GROUP BY 1, 2
)
SELECT k.campaign_id, k.ad_id, coalesce(c, 0) AS clicks, coalesce(c, 0) + coalesce(i, 0) AS interactions,
       100.0 * coalesce(c, 0) / nullif(coalesce(c, 0) + coalesce(i, 0), 0) AS observed_ctr,
       k.ctr * 100 AS catalog_ctr,
       100.0 * coalesce(c, 0) / nullif(coalesce(c, 0) + coalesce(i, 0), 0) - k.ctr * 100 AS difference
FROM ad_catalog k LEFT JOIN per_ad p ON k.ad_id = p.ad_id AND k.campaign_id = p.campaign_id
"""
