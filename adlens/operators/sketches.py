"""Small summaries that are stored per period and combined later: audiences and delivery delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.parsing import seconds_between
from adlens.functions.timebuckets import hour_start, utc_day

#: Base-2 logarithm of the users that an audience sketch holds; smaller audiences are exact. The error is below 2% at this size.
AUDIENCE_SIZE = 14
#: Accuracy of delay sketches: ranks are off by about 0.5% of the records at most.
DELAY_SIZE = 800


def daily_audiences(events: DataFrame) -> DataFrame:
    """A mergeable sketch of the users that each campaign reached per UTC day of event time."""
    seen = events.where((M.is_click() | M.is_impression()) & F.col("campaign_id").isNotNull()
                        & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return seen.groupBy("campaign_id", utc_day("event_time").alias("day")).agg(
        F.theta_sketch_agg("user_id", AUDIENCE_SIZE).alias("audience"))


def audience_churn(daily: DataFrame) -> DataFrame:
    """Per campaign and week, from Monday on: its users, and how many stayed, joined and left since the week before.

    Works on stored ``daily_audiences`` alone.
    """
    weekly = daily.groupBy("campaign_id", F.trunc("day", "week").alias("week")).agg(
        F.theta_union_agg("audience", AUDIENCE_SIZE).alias("now"))
    before = weekly.select("campaign_id", F.date_add("week", 7).alias("week"), F.col("now").alias("before"))
    both = weekly.join(before, ["campaign_id", "week"], "left")
    users = F.theta_sketch_estimate("now")

    def of_both(sketch):
        return F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(sketch))

    return both.select(
        "campaign_id", "week", users.alias("users"),
        F.coalesce(of_both(F.theta_intersection("now", "before")), F.lit(0)).cast("long").alias("stayed"),
        F.coalesce(of_both(F.theta_difference("now", "before")), users).alias("joined"),
        F.coalesce(of_both(F.theta_difference("before", "now")), F.lit(0)).cast("long").alias("lost"))


def hourly_delays(events: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: records with an event time, and a mergeable sketch of their delays in seconds."""
    lag = seconds_between("arrival_time", "event_time_us")
    return (
        events.where(F.col("event_time_us").isNotNull()).select(hour_start("arrival_time").alias("hour"), lag.alias("lag"))
        .groupBy("hour").agg(F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_double("lag", DELAY_SIZE).alias("delays"))
    )


def delay_history(hourly: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile delay per hour and per day, from stored ``hourly_delays`` alone."""
    days = hourly.groupBy(F.timestamp_seconds(F.unix_date(utc_day("hour")).cast("long") * 86400).alias("period_start")).agg(
        F.sum("records").alias("records"), F.kll_merge_agg_double("delays", DELAY_SIZE).alias("delays"))
    hours = hourly.select(F.col("hour").alias("period_start"), "records", "delays")
    both = hours.select(F.lit("hour").alias("grain"), "*").union(days.select(F.lit("day").alias("grain"), "*"))
    return both.select("grain", "period_start", "records", *[
        F.kll_sketch_get_quantile_double("delays", F.lit(share)).alias(name)
        for name, share in (("lag_p50", 0.5), ("lag_p90", 0.9), ("lag_p99", 0.99))])
