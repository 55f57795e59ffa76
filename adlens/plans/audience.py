"""Audience jobs over the stored topic records: users, reach, frequency, sessions."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import audience
from adlens.plans.event_sql import WITH_EVENTS, ctr_sql
from adlens.plans.topic_metrics import topic_events


def user_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: clicks, impressions, CTR and distinct ads clicked."""
    return audience.user_click_counts(topic_events(spark, base_dir))


USER_CLICK_COUNTS_SQL = WITH_EVENTS + f"""
, per_user AS (
  SELECT user_id,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(DISTINCT ad_id) FILTER (WHERE event_type = 'click') AS ads_clicked
  FROM events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, clicks, impressions, {ctr_sql('clicks', 'clicks + impressions')} AS ctr, ads_clicked
FROM per_user
"""


def distinct_users_per_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users reached and distinct clickers per campaign."""
    return audience.distinct_users_per_campaign(topic_events(spark, base_dir))


DISTINCT_USERS_PER_CAMPAIGN_SQL = WITH_EVENTS + """
SELECT campaign_id, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'click') AS clickers
FROM events
WHERE event_type IN ('click', 'impression') AND user_id IS NOT NULL
GROUP BY campaign_id
"""


def reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: the distribution of impressions per user (1 .. 9, 10+)."""
    return audience.reach_frequency(topic_events(spark, base_dir))


REACH_FREQUENCY_SQL = WITH_EVENTS + """
, per_user AS (
  SELECT campaign_id, user_id, count(*) AS n FROM events
  WHERE event_type = 'impression' AND campaign_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY campaign_id, user_id
)
SELECT campaign_id, CASE WHEN n >= 10 THEN '10+' ELSE CAST(n AS VARCHAR) END AS frequency,
       count(*) AS users, CAST(sum(n) AS BIGINT) AS impressions
FROM per_user GROUP BY 1, 2
"""


def suspicious_click_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with at least 20 interactions of which at least 80% are clicks."""
    return audience.suspicious_click_users(topic_events(spark, base_dir))


SUSPICIOUS_CLICK_USERS_SQL = WITH_EVENTS + """
, per_user AS (
  SELECT user_id,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type IN ('click', 'impression')) AS interactions,
         count(DISTINCT campaign_id) FILTER (WHERE event_type = 'click') AS campaigns,
         CAST(coalesce(sum(cost_per_click) FILTER (WHERE event_type = 'click'), 0) AS DECIMAL(38,6))
           AS cost
  FROM events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, clicks, interactions, CAST(clicks AS DOUBLE) / interactions AS click_share,
       campaigns, cost
FROM per_user
WHERE interactions >= 20 AND CAST(clicks AS DOUBLE) / interactions >= 0.8
"""


def new_vs_returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: active users split into first-time and returning users."""
    return audience.new_vs_returning_users(topic_events(spark, base_dir))


NEW_VS_RETURNING_USERS_SQL = WITH_EVENTS + """
, days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), firsts AS (
  SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM days
)
SELECT day, count(*) AS active_users, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_users
FROM firsts GROUP BY day
"""


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's sessions, split at 30 minutes of inactivity."""
    return audience.user_sessions(topic_events(spark, base_dir)).select(
        "user_id", "session_start", "session_end", "events", "clicks", "ads"
    )


USER_SESSIONS_SQL = WITH_EVENTS + """
, ev AS (
  SELECT user_id, CAST(epoch(event_time) AS BIGINT) AS t, event_type, ad_id FROM events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w >= 1800 THEN 1 ELSE 0 END AS new_s
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY t)
), numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS sid
  FROM flagged
)
SELECT user_id, to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(DISTINCT ad_id) AS ads
FROM numbered GROUP BY user_id, sid
"""


def approx_distinct_users_per_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: exact interaction records and approximate distinct users."""
    return audience.approx_distinct_users_per_campaign(topic_events(spark, base_dir))


def approx_daily_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: exact records and approximate distinct users."""
    return audience.approx_daily_reach(topic_events(spark, base_dir))


def heavy_hitter_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users producing at least 0.1% of all clicks, with approximate click counts."""
    return audience.heavy_hitter_users(topic_events(spark, base_dir))


def ad_fatigue_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """CTR of each ad by the user's exposure count to it (1 .. 9, 10+)."""
    return audience.ad_fatigue_curve(topic_events(spark, base_dir))


AD_FATIGUE_CURVE_SQL = WITH_EVENTS + f"""
, ranked AS (
  SELECT campaign_id, ad_id, event_type,
         row_number() OVER (PARTITION BY campaign_id, ad_id, user_id
                            ORDER BY event_time_us, "partition", "offset") AS n
  FROM events
  WHERE event_type IN ('click', 'impression') AND campaign_id IS NOT NULL AND ad_id IS NOT NULL
    AND user_id IS NOT NULL AND event_time IS NOT NULL
), agg AS (
  SELECT campaign_id, ad_id, CASE WHEN n >= 10 THEN '10+' ELSE CAST(n AS VARCHAR) END AS exposure,
         count(*) AS interactions, count(*) FILTER (WHERE event_type = 'click') AS clicks
  FROM ranked GROUP BY 1, 2, 3
)
SELECT campaign_id, ad_id, exposure, interactions, clicks, {ctr_sql('clicks', 'interactions')} AS ctr FROM agg
"""
