"""Statistical CTR jobs over the stored topic records."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import ctr_stats, decode
from adlens.plans.event_sql import WITH_EVENTS
from adlens.plans.topic_metrics import topic_events
from adlens.sources import tables


def ctr_confidence_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad's CTR with a 95% Wilson score interval."""
    return ctr_stats.wilson_interval(topic_events(spark, base_dir))


CTR_CONFIDENCE_INTERVALS_SQL = WITH_EVENTS + """
, per_ad AS (
  SELECT campaign_id, ad_id, count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type IN ('click', 'impression')) AS interactions
  FROM events WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT *, CAST(clicks AS DOUBLE) / interactions AS p, 1.959964 AS z FROM per_ad WHERE interactions > 0
)
SELECT campaign_id, ad_id, clicks, interactions, 100 * p AS ctr,
       100 * (p + z * z / (2 * interactions)
              - z * sqrt(p * (1 - p) / interactions + z * z / (4 * interactions * interactions)))
           / (1 + z * z / interactions) AS ctr_low,
       100 * (p + z * z / (2 * interactions)
              + z * sqrt(p * (1 - p) / interactions + z * z / (4 * interactions * interactions)))
           / (1 + z * z / interactions) AS ctr_high
FROM p
"""


def ab_compare_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-proportion z test of each ad against the rest of its campaign."""
    return ctr_stats.compare_with_rest_of_campaign(topic_events(spark, base_dir))


def smoothed_ad_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad's CTR shrunk toward a beta-binomial prior fitted over all ads."""
    return ctr_stats.smoothed_ctr(topic_events(spark, base_dir))


def sampled_campaign_ctr(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Campaign clicks, interactions and CTR estimated from a 10% Bernoulli sample of records.

    The sample is drawn from the raw records, before any decoding, so only
    the sampled tenth is parsed.
    """
    records = tables.read_table(spark, base_dir, tables.TOPIC_RECORDS)
    sampled = records.sample(withReplacement=False, fraction=fraction, seed=seed)
    return ctr_stats.sampled_campaign_ctr(decode.parse_records(sampled), fraction)
