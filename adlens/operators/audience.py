"""Who the ads reach: per-user activity, reach, frequency and sessions.

Distinct counts are built as two ordinary aggregates - first one row per
(group, user), then a count per group - instead of a single ``countDistinct``.
The first step removes repeats inside each task before the shuffle and
spreads a large campaign over many tasks by user, so neither a hot campaign
nor a hot user is ever gathered into one task.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions import measures as M
from adlens.functions.timebuckets import utc_day


def _interaction(df: DataFrame) -> DataFrame:
    return df.where(M.is_click() | M.is_impression())


def user_click_counts(events: DataFrame) -> DataFrame:
    """Per user: clicks, impressions, CTR and number of distinct ads clicked."""
    per_user_ad = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "ad_id")
        .agg(M.click_count().alias("c"), M.impression_count().alias("i"))
    )
    per_user = per_user_ad.groupBy("user_id").agg(
        F.sum("c").alias("clicks"),
        F.sum("i").alias("impressions"),
        F.count_if((F.col("c") > 0) & F.col("ad_id").isNotNull()).alias("ads_clicked"),
    )
    with_n = per_user.withColumn("_n", F.col("clicks") + F.col("impressions"))
    return with_n.select(
        "user_id", "clicks", "impressions", M.ctr_percent("clicks", "_n").alias("ctr"), "ads_clicked"
    )


def distinct_users_per_campaign(events: DataFrame) -> DataFrame:
    """Per campaign: distinct users reached and distinct users who clicked."""
    per_pair = (
        _interaction(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("campaign_id", "user_id")
        .agg(F.max(M.is_click()).alias("clicked"))
    )
    return per_pair.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("clicked").alias("clickers")
    )


def reach_frequency(events: DataFrame, cap: int = 10) -> DataFrame:
    """Per campaign: how many users saw it 1, 2, ... and ``cap``+ times."""
    per_user = (
        events.where(
            M.is_impression() & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()
        )
        .groupBy("campaign_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bucket = F.when(F.col("n") >= cap, F.lit(f"{cap}+")).otherwise(F.col("n").cast("string"))
    return (
        per_user.groupBy("campaign_id", bucket.alias("frequency"))
        .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("impressions"))
    )


def suspicious_click_users(
    events: DataFrame, min_interactions: int = 20, min_click_share: float = 0.8
) -> DataFrame:
    """Users with many interactions of which nearly all are clicks."""
    per_pair = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "campaign_id")
        .agg(
            M.click_count().alias("c"),
            M.impression_count().alias("i"),
            F.sum(F.when(M.is_click(), F.col("cost_per_click"))).alias("cost"),
        )
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("c").alias("clicks"),
        (F.sum("c") + F.sum("i")).alias("interactions"),
        F.count_if((F.col("c") > 0) & F.col("campaign_id").isNotNull()).alias("campaigns"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,6)").alias("cost"),
    )
    share = M.ratio("clicks", "interactions")
    return per_user.select(
        "user_id", "clicks", "interactions", share.alias("click_share"), "campaigns", "cost"
    ).where((F.col("interactions") >= min_interactions) & (F.col("click_share") >= min_click_share))


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Per UTC day: active users, first-time users and returning users."""
    days = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", utc_day("event_time").alias("day"))
        .distinct()
    )
    # The window sees one row per (user, active day), never raw events.
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    return first.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
    ).withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def user_sessions(events: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 60) -> DataFrame:
    """Sessions per user: runs of events less than ``gap_seconds`` apart.

    Events are cut into ``chunk_seconds``-wide time chunks.  Ordering work
    (the previous event, the latest session start) runs inside each (user,
    chunk) only.  What happened before a chunk - the user's last event time
    and latest session start - comes from running maxima over per-chunk
    summaries, one row per active minute of the user.  A heavy user is
    therefore spread over many tasks, one per active minute.
    """
    # The narrow event columns are written once to the checkpoint folder;
    # every later branch reads that copy instead of decoding the records again.
    ev = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", F.unix_seconds("event_time").alias("t"), M.is_click().alias("is_click"), "ad_id")
        .withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds)))
        .checkpoint()
    )
    earlier_chunks = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_last = ev.groupBy("user_id", "chunk").agg(F.max("t").alias("last_t")).select(
        "user_id", "chunk", F.max("last_t").over(earlier_chunks).alias("prev_chunk_last")
    )
    by_time = Window.partitionBy("user_id", "chunk").orderBy("t")
    ev = ev.join(chunk_last, ["user_id", "chunk"]).withColumn("prev_t", F.lag("t").over(by_time))
    prev = F.coalesce(F.col("prev_t"), F.col("prev_chunk_last"))
    ev = ev.withColumn(
        "start_t", F.when(prev.isNull() | (F.col("t") - prev >= gap_seconds), F.col("t"))
    ).withColumn("run_start", F.max("start_t").over(by_time))
    chunk_starts = ev.groupBy("user_id", "chunk").agg(F.max("start_t").alias("chunk_start"))
    carry = chunk_starts.select(
        "user_id", "chunk", F.max("chunk_start").over(earlier_chunks).alias("carry_start")
    )
    ev = ev.join(carry, ["user_id", "chunk"]).withColumn("session", F.coalesce("run_start", "carry_start"))
    return ev.groupBy("user_id", "session").agg(
        F.timestamp_seconds(F.min("t")).alias("session_start"),
        F.timestamp_seconds(F.max("t")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_click").alias("clicks"),
        F.count_distinct("ad_id").alias("ads"),
    ).drop("session")


def approx_distinct_users_per_campaign(events: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per campaign: exact record count and a mergeable HLL estimate of distinct users."""
    return (
        _interaction(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users"),
        )
    )


def approx_daily_reach(events: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per UTC day: exact record count and an HLL estimate of distinct users."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users"),
        )
    )


_CANDIDATES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("approx_clicks", T.LongType()),
        T.StructField("seen", T.LongType()),
    ]
)


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of user ids, keeping at most ``counters`` entries.

    Each estimate undercounts by at most (rows in the partition) / (counters + 1).
    A last row with a NULL user carries the partition's exact row count.
    """

    def summarize(batches):
        kept = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            counts = pdf["user_id"].value_counts()
            kept = kept.add(counts, fill_value=0).astype("int64")
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > cut] - cut
        out = pd.DataFrame({"user_id": kept.index.astype(object), "approx_clicks": kept.values})
        out["seen"] = 0
        total = pd.DataFrame({"user_id": [None], "approx_clicks": [0], "seen": [seen]})
        yield pd.concat([out, total], ignore_index=True).astype({"approx_clicks": "int64", "seen": "int64"})

    return summarize


def heavy_hitter_users(events: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Users with at least ``support`` of all clicks, with approximate click counts.

    One pass over the clicks builds a Misra-Gries summary per task (at most
    ``2 / error`` counters, so summed undercounts stay within ``error / 2``
    of all clicks); only those summaries are shuffled and merged.  Users are
    reported when their merged estimate reaches ``support - error / 2`` of
    all clicks, which keeps every user at or above ``support`` and nobody
    below ``support - error``.
    """
    counters = int(2 / error)
    clicks = events.where(M.is_click() & F.col("user_id").isNotNull()).select("user_id")
    # The merged summary is small (at most ``counters`` rows per task); it is
    # checkpointed so the total and the candidates come from one pass.
    merged = (
        clicks.mapInPandas(_misra_gries(counters), _CANDIDATES)
        .groupBy("user_id")
        .agg(F.sum("approx_clicks").alias("approx_clicks"), F.sum("seen").alias("seen"))
        .checkpoint()
    )
    total = merged.where(F.col("user_id").isNull()).select(F.sum("seen")).scalar()
    return merged.where(
        F.col("user_id").isNotNull()
        & (F.col("approx_clicks") >= F.lit(support - error / 2) * total)
        & (F.col("approx_clicks") > 0)
    ).select("user_id", "approx_clicks", total.cast("bigint").alias("total_clicks"))


def ad_fatigue_curve(events: DataFrame, cap: int = 10, chunk_seconds: int = 60) -> DataFrame:
    """CTR of each ad by how many times the same user had already interacted with it.

    Each click or impression of a (campaign, ad, user) gets its 1-based
    position in event-time order (ties by topic position); positions from
    ``cap`` on are pooled as ``cap``+.  Events are cut into time chunks: a
    window over per-chunk counts (one row per active minute of the pair)
    gives how many exposures came before each chunk, and events are ranked
    only inside their (pair, chunk), so a user who sees one ad very often is
    spread over many tasks.
    """
    pair = ["campaign_id", "ad_id", "user_id"]
    seen = events.where(
        (M.is_click() | M.is_impression())
        & F.col("campaign_id").isNotNull()
        & F.col("ad_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("event_time").isNotNull()
    ).select(
        *pair,
        "event_time_us",
        "partition",
        "offset",
        M.is_click().alias("is_click"),
        F.floor(F.unix_micros("event_time_us") / F.lit(chunk_seconds * 1_000_000)).alias("chunk"),
    )
    earlier = Window.partitionBy(*pair).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = seen.groupBy(*pair, "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        *pair, "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    order = Window.partitionBy(*pair, "chunk").orderBy("event_time_us", "partition", "offset")
    ranked = seen.join(chunks, [*pair, "chunk"]).withColumn(
        "n", F.col("before") + F.row_number().over(order)
    )
    bucket = F.when(F.col("n") >= cap, F.lit(f"{cap}+")).otherwise(F.col("n").cast("string"))
    agg = ranked.groupBy("campaign_id", "ad_id", bucket.alias("exposure")).agg(
        F.count(F.lit(1)).alias("interactions"), F.count_if("is_click").alias("clicks")
    )
    return agg.withColumn("ctr", M.ctr_percent("clicks", "interactions"))
