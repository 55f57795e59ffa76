"""Campaign and ad metrics over every stored topic record.

These are the batch form of the streaming metrics job: the same decoding and
the same five measures, computed over a whole snapshot of the topic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.operators import decode, dedup, metrics
from adlens.plans.event_sql import (
    CLICKS_SQL,
    COST_SUM_SQL,
    IMPRESSIONS_SQL,
    WITH_EVENTS,
    ctr_sql,
)
from adlens.sources import tables


def topic_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.parse_records(tables.read_table(spark, base_dir, tables.TOPIC_RECORDS))


def campaign_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, impressions, cost, interactions and CTR per campaign over all records."""
    return metrics.campaign_metrics(topic_events(spark, base_dir))


CAMPAIGN_METRICS_SQL = WITH_EVENTS + f"""
, sums AS (
  SELECT campaign_id, {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM events GROUP BY campaign_id
)
SELECT campaign_id, c AS campaign_clicks, i AS campaign_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS campaign_cost, c + i AS campaign_interactions,
       {ctr_sql('c', 'c + i')} AS campaign_ctr
FROM sums
"""


def ad_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five measures per campaign and ad over all records."""
    return metrics.ad_metrics(topic_events(spark, base_dir))


AD_METRICS_SQL = WITH_EVENTS + f"""
, sums AS (
  SELECT campaign_id, ad_id, {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM events GROUP BY campaign_id, ad_id
)
SELECT campaign_id, ad_id, c AS ad_clicks, i AS ad_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS ad_cost, c + i AS ad_interactions,
       {ctr_sql('c', 'c + i')} AS ad_ctr
FROM sums
"""

# Only these columns travel through the copy-collapsing aggregate (plus the
# grouping ids of the metric); the raw message is left behind.
_DEDUP_INPUT = ("event_id", "partition", "offset", "event_type", "cost_per_click")

# Records counted once per event id: the copy at the smallest (partition, offset).
_DEDUP_EVENTS_SQL = """
, once AS (
  SELECT * FROM events WHERE event_id IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") AS rn
    FROM events WHERE event_id IS NOT NULL) WHERE rn = 1
)"""


def campaign_metrics_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign metrics counting each event id once (first copy on the topic)."""
    events = topic_events(spark, base_dir).select(*_DEDUP_INPUT, "campaign_id")
    return metrics.campaign_metrics(dedup.first_copy_per_event(events))


CAMPAIGN_METRICS_DEDUP_SQL = WITH_EVENTS + _DEDUP_EVENTS_SQL + f"""
, sums AS (
  SELECT campaign_id, {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM once GROUP BY campaign_id
)
SELECT campaign_id, c AS campaign_clicks, i AS campaign_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS campaign_cost, c + i AS campaign_interactions,
       {ctr_sql('c', 'c + i')} AS campaign_ctr
FROM sums
"""


def ad_metrics_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad metrics counting each event id once (first copy on the topic)."""
    events = topic_events(spark, base_dir).select(*_DEDUP_INPUT, "campaign_id", "ad_id")
    return metrics.ad_metrics(dedup.first_copy_per_event(events))


AD_METRICS_DEDUP_SQL = WITH_EVENTS + _DEDUP_EVENTS_SQL + f"""
, sums AS (
  SELECT campaign_id, ad_id, {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM once GROUP BY campaign_id, ad_id
)
SELECT campaign_id, ad_id, c AS ad_clicks, i AS ad_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS ad_cost, c + i AS ad_interactions,
       {ctr_sql('c', 'c + i')} AS ad_ctr
FROM sums
"""


def metrics_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad, campaign and grand-total metrics in one result (level column tells which)."""
    return metrics.metrics_rollup(topic_events(spark, base_dir))


METRICS_ROLLUP_SQL = WITH_EVENTS + f"""
, sums AS (
  SELECT CASE grouping(campaign_id, ad_id) WHEN 0 THEN 'ad' WHEN 1 THEN 'campaign' ELSE 'total' END
           AS level,
         campaign_id, ad_id, {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM events GROUP BY ROLLUP (campaign_id, ad_id)
)
SELECT level, campaign_id, ad_id, c AS clicks, i AS impressions,
       CAST(round(spend, 2) AS DOUBLE) AS cost, c + i AS interactions, {ctr_sql('c', 'c + i')} AS ctr
FROM sums
"""


def ad_share_of_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad's share of its campaign's clicks and spend."""
    events = topic_events(spark, base_dir).where(
        F.col("campaign_id").isNotNull() & F.col("ad_id").isNotNull()
    )
    per_ad = events.groupBy("campaign_id", "ad_id").agg(
        M.click_count().alias("ad_clicks"),
        M.click_cost_sum_or_zero().cast("decimal(38,6)").alias("ad_cost"),
    )
    # Campaign totals come from an aggregate of the per-ad rows joined back,
    # so a campaign with very many ads is not gathered into one task.
    per_campaign = per_ad.groupBy("campaign_id").agg(
        F.sum("ad_clicks").alias("campaign_clicks"),
        F.sum("ad_cost").cast("decimal(38,6)").alias("campaign_cost"),
    )
    return per_ad.join(per_campaign, "campaign_id").select(
        "campaign_id",
        "ad_id",
        "ad_clicks",
        "campaign_clicks",
        M.ratio("ad_clicks", "campaign_clicks").alias("click_share"),
        "ad_cost",
        "campaign_cost",
        M.ratio("ad_cost", "campaign_cost").alias("cost_share"),
    )


AD_SHARE_OF_CAMPAIGN_SQL = WITH_EVENTS + """
, per_ad AS (
  SELECT campaign_id, ad_id,
         count(*) FILTER (WHERE event_type = 'click') AS ad_clicks,
         CAST(coalesce(sum(cost_per_click) FILTER (WHERE event_type = 'click'), 0) AS DECIMAL(38,6))
           AS ad_cost
  FROM events WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL
  GROUP BY campaign_id, ad_id
), with_campaign AS (
  SELECT *, sum(ad_clicks) OVER (PARTITION BY campaign_id) AS campaign_clicks,
         CAST(sum(ad_cost) OVER (PARTITION BY campaign_id) AS DECIMAL(38,6)) AS campaign_cost
  FROM per_ad
)
SELECT campaign_id, ad_id, ad_clicks, CAST(campaign_clicks AS BIGINT) AS campaign_clicks,
       CAST(ad_clicks AS DOUBLE) / nullif(campaign_clicks, 0) AS click_share,
       ad_cost, campaign_cost,
       CAST(ad_cost AS DOUBLE) / nullif(CAST(campaign_cost AS DOUBLE), 0) AS cost_share
FROM with_campaign
"""


def top_ads_by_ctr(spark: SparkSession, base_dir: str, k: int = 3, min_interactions: int = 10) -> DataFrame:
    """The ``k`` ads with the highest CTR per campaign, among ads with enough traffic."""
    events = topic_events(spark, base_dir).where(
        F.col("campaign_id").isNotNull() & F.col("ad_id").isNotNull()
    )
    per_ad = (
        events.groupBy("campaign_id", "ad_id")
        .agg(M.click_count().alias("clicks"), M.impression_count().alias("impressions"))
        .withColumn("ad_interactions", F.col("clicks") + F.col("impressions"))
        .where(F.col("ad_interactions") >= min_interactions)
        .withColumn("ad_ctr", M.ctr_percent("clicks", "ad_interactions"))
    )
    return metrics.top_k_per_group(
        per_ad, "campaign_id", [F.desc("ad_ctr"), F.desc("ad_interactions"), F.asc("ad_id")], k, "ad_id"
    ).select("campaign_id", "rank", "ad_id", "ad_ctr", "ad_interactions")


TOP_ADS_BY_CTR_SQL = WITH_EVENTS + f"""
, per_ad AS (
  SELECT campaign_id, ad_id, {CLICKS_SQL} AS c, {CLICKS_SQL} + {IMPRESSIONS_SQL} AS n
  FROM events WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL
  GROUP BY campaign_id, ad_id
), ranked AS (
  SELECT campaign_id, ad_id, {ctr_sql('c', 'n')} AS ad_ctr, n AS ad_interactions
  FROM per_ad WHERE n >= 10
)
SELECT campaign_id, CAST(rank AS INTEGER) AS rank, ad_id, ad_ctr, ad_interactions FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id
                               ORDER BY ad_ctr DESC, ad_interactions DESC, ad_id ASC) AS rank
  FROM ranked) WHERE rank <= 3
"""


def campaign_spend_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every campaign ranked by total click spend, largest first; ties share a rank."""
    events = topic_events(spark, base_dir).where(F.col("campaign_id").isNotNull())
    spend = events.groupBy("campaign_id").agg(
        M.round_money(M.click_cost_sum_or_zero()).alias("campaign_cost")
    )
    return metrics.competition_rank(spend, "campaign_cost", "spend_rank").select(
        "campaign_id", "campaign_cost", "spend_rank"
    )


CAMPAIGN_SPEND_RANK_SQL = WITH_EVENTS + """
, spend AS (
  SELECT campaign_id,
         CAST(round(coalesce(sum(cost_per_click) FILTER (WHERE event_type = 'click'), 0), 2) AS DOUBLE)
           AS campaign_cost
  FROM events WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT campaign_id, campaign_cost,
       CAST(rank() OVER (ORDER BY campaign_cost DESC) AS INTEGER) AS spend_rank
FROM spend
"""


def decode_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with its position, key text and typed event columns."""
    return decode.decode_records(tables.read_table(spark, base_dir, tables.TOPIC_RECORDS))


DECODE_TOPIC_RECORDS_SQL = WITH_EVENTS + """
SELECT "partition", "offset", key_text AS key, event_id, event_time, event_type, user_id,
       ad_id, campaign_id, cost_per_click
FROM events
"""
