"""Event-time jobs over the stored topic records: lateness, lag, profiles, windows, backfill."""

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.timebuckets import parse_duration_seconds
from adlens.operators import timing
from adlens.plans.event_sql import CLICKS_SQL, COST_SUM_SQL, IMPRESSIONS_SQL, WITH_EVENTS, ctr_sql
from adlens.plans.topic_metrics import topic_events
from adlens.sources import tables

_LAG = "(epoch_us(arrival_time) - epoch_us(event_time_us)) / 1000000.0"


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that arrived more than 60 seconds after their event time."""
    return timing.late_event_report(topic_events(spark, base_dir))


LATE_EVENT_REPORT_SQL = WITH_EVENTS + f"""
SELECT "partition", "offset", event_id, campaign_id, event_time_us AS event_time, arrival_time,
       {_LAG} AS lag_seconds
FROM events WHERE event_time_us IS NOT NULL AND {_LAG} > 60
"""


def event_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: how long events take to reach the topic."""
    return timing.event_lag_stats(topic_events(spark, base_dir))


EVENT_LAG_STATS_SQL = WITH_EVENTS + f"""
SELECT campaign_id, count(*) AS records, count(event_time_us) AS timed,
       avg({_LAG}) AS mean_lag, max({_LAG}) AS max_lag,
       count(*) FILTER (WHERE {_LAG} > 60) AS late
FROM events GROUP BY campaign_id
"""


def approx_event_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: approximate median, 90th and 99th percentile of delivery lag."""
    return timing.approx_event_lag_quantiles(topic_events(spark, base_dir))


def first_last_seen_per_ad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad: first and last event time and arrival, and record count."""
    return timing.first_last_seen_per_ad(topic_events(spark, base_dir))


FIRST_LAST_SEEN_PER_AD_SQL = WITH_EVENTS + """
SELECT campaign_id, ad_id, min(event_time) AS first_event, max(event_time) AS last_event,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival, count(*) AS records
FROM events WHERE ad_id IS NOT NULL GROUP BY campaign_id, ad_id
"""


def campaign_hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, impressions and CTR per campaign and UTC hour of day, over all days."""
    return timing.campaign_hour_of_day_profile(topic_events(spark, base_dir))


CAMPAIGN_HOUR_OF_DAY_PROFILE_SQL = WITH_EVENTS + f"""
, agg AS (
  SELECT campaign_id, CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour_of_day,
         {CLICKS_SQL} AS clicks, {IMPRESSIONS_SQL} AS impressions
  FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT campaign_id, hour_of_day, clicks, impressions, {ctr_sql('clicks', 'clicks + impressions')} AS ctr
FROM agg
"""


def sliding_window_campaign_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign CTR in one-hour event-time windows sliding every fifteen minutes."""
    return timing.sliding_window_ctr(topic_events(spark, base_dir), "1 hour", "15 minutes")


SLIDING_WINDOW_CAMPAIGN_CTR_SQL = WITH_EVENTS + f"""
, spread AS (
  SELECT to_timestamp((floor(epoch(event_time) / 900) - k) * 900) AS window_start, campaign_id, event_type
  FROM events, range(0, 4) AS r(k) WHERE event_time IS NOT NULL
), agg AS (
  SELECT window_start, campaign_id, {CLICKS_SQL} AS clicks, {CLICKS_SQL} + {IMPRESSIONS_SQL} AS interactions
  FROM spread GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, campaign_id, clicks, interactions,
       {ctr_sql('clicks', 'interactions')} AS ctr
FROM agg
"""


def hourly_click_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign hours with clicks above the campaign's hourly mean plus three deviations."""
    return timing.hourly_click_anomalies(topic_events(spark, base_dir))


HOURLY_CLICK_ANOMALIES_SQL = WITH_EVENTS + f"""
, hourly AS (
  SELECT campaign_id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
         {CLICKS_SQL} AS clicks
  FROM events WHERE event_time IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2
), span AS (
  SELECT campaign_id, min(hour_start) AS lo, max(hour_start) AS hi FROM hourly GROUP BY 1
), grid AS (
  SELECT campaign_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span
), filled AS (
  SELECT g.campaign_id, g.hour_start, coalesce(h.clicks, 0) AS clicks
  FROM grid g LEFT JOIN hourly h ON g.campaign_id = h.campaign_id AND g.hour_start = h.hour_start
), stats AS (
  SELECT campaign_id, avg(clicks) AS m, stddev_pop(clicks) AS sd FROM filled GROUP BY 1
)
SELECT h.campaign_id, h.hour_start, h.clicks, m AS mean_clicks, sd AS stddev_clicks,
       (h.clicks - m) / nullif(sd, 0) AS z
FROM hourly h JOIN stats USING (campaign_id) WHERE h.clicks > m + 3 * sd
"""


def backfill_metric_history(spark: SparkSession, base_dir: str, bucket="5 seconds") -> DataFrame:
    """Campaign metric history rebuilt with fixed event-time buckets in place of batches.

    Writes the campaign and the ad history below the shared work folder and
    returns the first.
    """
    out = tables.new_work_dir(spark, "backfill_metric_history")
    write_backfilled_history(spark, base_dir, out, bucket)
    return spark.read.parquet(f"{out}/campaign_metric_history")


def write_backfilled_history(
    spark: SparkSession, base_dir: str, out_dir: str, bucket="5 seconds", mode: str = "errorifexists"
) -> None:
    """Write both backfilled history tables (campaign and ad, same buckets) below ``out_dir``."""
    seconds = parse_duration_seconds(bucket)
    events = topic_events(spark, base_dir)
    for level in ("campaign", "ad"):
        timing.backfill_history(events, level, seconds).write.mode(mode).parquet(
            f"{out_dir.rstrip('/')}/{level}_metric_history"
        )


BACKFILL_METRIC_HISTORY_SQL = WITH_EVENTS + f"""
, agg AS (
  SELECT to_timestamp(floor(epoch(event_time) / 5) * 5) AS "timestamp", campaign_id,
         {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM events GROUP BY 1, 2
)
SELECT "timestamp", campaign_id, c AS campaign_clicks, i AS campaign_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS campaign_cost, c + i AS campaign_interactions,
       {ctr_sql('c', 'c + i')} AS campaign_ctr
FROM agg
"""


def backfill_ad_metric_history(spark: SparkSession, base_dir: str, bucket="5 seconds") -> DataFrame:
    """Ad metric history rebuilt from stored records, in the same event-time buckets as the campaign history."""
    seconds = parse_duration_seconds(bucket)
    return timing.backfill_history(topic_events(spark, base_dir), "ad", seconds)


BACKFILL_AD_METRIC_HISTORY_SQL = WITH_EVENTS + f"""
, agg AS (
  SELECT to_timestamp(floor(epoch(event_time) / 5) * 5) AS "timestamp", campaign_id, ad_id,
         {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM events GROUP BY 1, 2, 3
)
SELECT "timestamp", campaign_id, ad_id, c AS ad_clicks, i AS ad_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS ad_cost, c + i AS ad_interactions,
       {ctr_sql('c', 'c + i')} AS ad_ctr
FROM agg
"""


def campaign_daily_event_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, impressions, cost, interactions and CTR per campaign and UTC event day."""
    return timing.daily_event_metrics(topic_events(spark, base_dir))


CAMPAIGN_DAILY_EVENT_METRICS_SQL = WITH_EVENTS + f"""
, agg AS (
  SELECT campaign_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
         {CLICKS_SQL} AS c, {IMPRESSIONS_SQL} AS i, {COST_SUM_SQL} AS spend
  FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT campaign_id, day, c AS campaign_clicks, i AS campaign_impressions,
       CAST(round(spend, 2) AS DOUBLE) AS campaign_cost, c + i AS campaign_interactions,
       {ctr_sql('c', 'c + i')} AS campaign_ctr
FROM agg
"""
