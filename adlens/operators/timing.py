"""Event time against arrival time: lateness, delivery lag, time profiles and windows."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.parsing import seconds_between
from adlens.functions.timebuckets import bucket_start, hour_start, utc_hour_of_day
from adlens.operators.metrics import finish_metrics, metric_aggregates


def with_lag(events: DataFrame) -> DataFrame:
    """Add ``lag_seconds``: arrival time minus exact event time (may be negative)."""
    return events.withColumn("lag_seconds", seconds_between("arrival_time", "event_time_us"))


def late_event_report(events: DataFrame, threshold_seconds: float = 60) -> DataFrame:
    """Records that reached the topic more than ``threshold_seconds`` after their event."""
    return (
        with_lag(events)
        .where(F.col("lag_seconds") > threshold_seconds)
        .select(
            "partition",
            "offset",
            "event_id",
            "campaign_id",
            F.col("event_time_us").alias("event_time"),
            "arrival_time",
            "lag_seconds",
        )
    )


def event_lag_stats(events: DataFrame, late_seconds: float = 60) -> DataFrame:
    """Per campaign: records, timed records, mean and maximum lag, late records."""
    return (
        with_lag(events)
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("event_time_us").alias("timed"),
            F.avg("lag_seconds").alias("mean_lag"),
            F.max("lag_seconds").alias("max_lag"),
            F.count_if(F.col("lag_seconds") > late_seconds).alias("late"),
        )
    )


def approx_event_lag_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per campaign: approximate 50th, 90th and 99th percentile of delivery lag.

    ``percentile_approx`` keeps a mergeable summary per task, so a large
    campaign is summarised in parallel; the rank error is at most
    ``1 / accuracy`` of the campaign's records (0.1% by default, well inside
    a 1% target).  The summary grows with ``accuracy``, and a task holds
    one per campaign it sees, so the default is kept modest.
    """
    timed = with_lag(events).where(F.col("lag_seconds").isNotNull())
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("timed"), q.alias("q")).select(
        "campaign_id",
        "timed",
        F.col("q")[0].alias("lag_p50"),
        F.col("q")[1].alias("lag_p90"),
        F.col("q")[2].alias("lag_p99"),
    )


def first_last_seen_per_ad(events: DataFrame) -> DataFrame:
    """Per ad: first and last event time and arrival time, and record count."""
    return (
        events.where(F.col("ad_id").isNotNull())
        .groupBy("campaign_id", "ad_id")
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def campaign_hour_of_day_profile(events: DataFrame) -> DataFrame:
    """Clicks, impressions and CTR per campaign and UTC hour of the day."""
    agg = (
        events.where(F.col("event_time").isNotNull())
        .groupBy("campaign_id", utc_hour_of_day("event_time").alias("hour_of_day"))
        .agg(M.click_count().alias("clicks"), M.impression_count().alias("impressions"))
    )
    return agg.withColumn("_n", F.col("clicks") + F.col("impressions")).select(
        "campaign_id", "hour_of_day", "clicks", "impressions", M.ctr_percent("clicks", "_n").alias("ctr")
    )


def sliding_window_ctr(events: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Campaign clicks, interactions and CTR in overlapping event-time windows."""
    agg = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", length, slide).alias("w"), "campaign_id")
        .agg(
            M.click_count().alias("clicks"),
            (M.click_count() + M.impression_count()).alias("interactions"),
        )
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "campaign_id",
        "clicks",
        "interactions",
        M.ctr_percent("clicks", "interactions").alias("ctr"),
    )


def hourly_click_anomalies(events: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Campaign hours whose clicks exceed the campaign's hourly mean by ``sigmas`` deviations.

    The mean and population deviation run over every clock hour from the
    campaign's first to last active hour, hours without clicks counting 0.
    Those empty hours are never materialised: with N hours in the span, S
    the click sum and Q the sum of squares, mean = S / N and
    variance = (N * Q - S^2) / N^2, computed exactly in decimals.  The
    window only sees one row per active campaign hour.
    """
    hourly = (
        events.where(F.col("event_time").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", hour_start("event_time").alias("hour_start"))
        .agg(M.click_count().alias("clicks"))
    )
    campaign = Window.partitionBy("campaign_id")
    big = "decimal(38,0)"
    stats = hourly.select(
        "campaign_id",
        "hour_start",
        "clicks",
        (
            (F.unix_seconds(F.max("hour_start").over(campaign)) - F.unix_seconds(F.min("hour_start").over(campaign)))
            / 3600
            + 1
        ).cast("long").alias("n"),
        F.sum("clicks").over(campaign).cast(big).alias("s"),
        F.sum(F.col("clicks") * F.col("clicks")).over(campaign).cast(big).alias("q"),
    )
    n = F.col("n").cast(big)
    mean = F.col("s").cast("double") / F.col("n")
    variance = ((n * F.col("q") - F.col("s") * F.col("s")).cast("double")) / (
        F.col("n").cast("double") * F.col("n").cast("double")
    )
    # clicks > mean + sigmas * stddev, multiplied by N and squared, so that no rounding decides.
    above = n * F.col("clicks") - F.col("s")
    spread = (n * F.col("q") - F.col("s") * F.col("s")) * F.lit(Decimal(str(sigmas)) ** 2)
    scored = stats.where((above > 0) & (above * above > spread)).select(
        "campaign_id",
        "hour_start",
        "clicks",
        mean.alias("mean_clicks"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("stddev_clicks"),
    )
    return scored.withColumn(
        "z", (F.col("clicks") - F.col("mean_clicks")) / F.nullif(F.col("stddev_clicks"), F.lit(0.0))
    )


def backfill_history(events: DataFrame, level: str = "campaign", bucket_seconds: int = 5) -> DataFrame:
    """Metric history rebuilt from events, with fixed event-time buckets as batches.

    ``level`` is ``"campaign"`` or ``"ad"``.  A bucket starts at a multiple of
    ``bucket_seconds`` from 1970-01-01 UTC; events without a time form rows
    with a NULL timestamp.  The bucket start becomes the row's ``timestamp``.
    """
    keys = ["campaign_id"] if level == "campaign" else ["campaign_id", "ad_id"]
    bucketed = events.withColumn("timestamp", bucket_start("event_time", bucket_seconds))
    agg = bucketed.groupBy("timestamp", *keys).agg(*metric_aggregates(level))
    return finish_metrics(agg, ["timestamp", *keys], level)


def daily_event_metrics(events: DataFrame) -> DataFrame:
    """The five measures per campaign and UTC event day (events without a time are left out)."""
    from adlens.functions.timebuckets import utc_day

    timed = events.where(F.col("event_time").isNotNull()).withColumn("day", utc_day("event_time"))
    agg = timed.groupBy("campaign_id", "day").agg(*metric_aggregates("campaign"))
    return finish_metrics(agg, ["campaign_id", "day"], "campaign")
