"""Data-quality checks on topic records, CSV rows, the ad catalog and their agreement.

Catalog lookups are plain equi-joins on the exact (ad_id, campaign_id) text.
Events are pre-aggregated to one row per ad (or per ad and cost) before the
join wherever the answer allows, so the join moves small tables.  The
catalog is not force-broadcast: it grows with the data, and adaptive query
execution broadcasts it only after measuring it below the broadcast
threshold, falling back to a shuffle join (with skew splitting) otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.parsing import epoch_seconds, is_json_object, payload_to_text
from adlens.operators.sequences import consecutive_pairs

# The message fields as ``parse_records`` leaves them, before any casting.
RAW_TEXT_FIELDS = ["event_id", "timestamp_text", "event_type", "user_id", "ad_id", "campaign_id", "cost_text"]

# Reasons a topic record fails validation, in the order they are checked.
RECORD_REASONS = (
    "malformed",
    "missing_field",
    "bad_timestamp",
    "bad_event_type",
    "bad_cost",
    "unknown_ad",
    "key_mismatch",
)


def catalog_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct (ad_id, campaign_id) pairs the catalog lists."""
    return catalog.select("ad_id", "campaign_id").distinct()


def record_reasons(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each parsed record with ``reason``: the first failed rule, or 'ok'.

    ``events`` must come from ``parse_records`` (it needs the raw value,
    key and field texts).
    """
    listed = catalog_pairs(catalog).withColumn("_listed", F.lit(True))
    joined = events.join(listed, ["ad_id", "campaign_id"], "left")
    is_object = is_json_object(payload_to_text("value"))
    missing = (
        F.col("event_id").isNull()
        | F.col("event_type").isNull()
        | F.col("campaign_id").isNull()
        | F.col("ad_id").isNull()
    )
    bad_cost = (M.is_click() & F.col("cost_per_click").isNull()) | (
        M.is_impression() & F.col("cost_text").isNotNull()
    )
    key_mismatch = F.col("key").isNotNull() & (F.col("key") != F.col("campaign_id").cast("binary"))
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(epoch_seconds("timestamp_text").isNull(), F.lit("bad_timestamp"))
        .when(~(M.is_click() | M.is_impression()), F.lit("bad_event_type"))
        .when(bad_cost, F.lit("bad_cost"))
        .when(F.col("_listed").isNull(), F.lit("unknown_ad"))
        .when(key_mismatch, F.lit("key_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("reason", reason).drop("_listed")


def orphan_ad_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ads named in events that the catalog does not list for that campaign."""
    per_ad = (
        events.where(F.col("ad_id").isNotNull())
        .groupBy("campaign_id", "ad_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    orphans = per_ad.join(catalog_pairs(catalog), ["ad_id", "campaign_id"], "left_anti")
    known_ads = catalog.select("ad_id").distinct().withColumn("in_catalog", F.lit(True))
    return orphans.join(known_ads, "ad_id", "left").select(
        "campaign_id", "ad_id", "records", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


def key_value_mismatch(events: DataFrame) -> DataFrame:
    """Records whose key text differs from the message's campaign id (NULL is a value)."""
    key_text = F.col("key").cast("string")
    return events.where(~key_text.eqNullSafe(F.col("campaign_id"))).select(
        "partition", "offset", key_text.alias("key_text"), "campaign_id"
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids found in two or more records, with positions, arrival span and value variants.

    Distinct values are counted on a SHA-256 digest of the value rather than
    the value itself, so long messages are not carried through the shuffle.
    """
    per_id = (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("partition", "offset").alias("positions"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
        )
    )
    return per_id.where(F.col("records") >= 2)


def offset_gap_report(records: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    pairs = consecutive_pairs(records, ["topic", "partition"], "offset", chunk)
    return pairs.where(F.col("next_value") - F.col("prev_value") > 1).select(
        "topic",
        "partition",
        F.col("prev_value").alias("after_offset"),
        F.col("next_value").alias("before_offset"),
        (F.col("next_value") - F.col("prev_value") - 1).alias("missing"),
    )


def partition_skew_report(records: DataFrame) -> DataFrame:
    """Records per topic partition, their share, key spread and dominant key."""
    per_key = records.groupBy("topic", "partition", F.col("key").cast("string").alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_partition = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.count("k").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        # Largest count first, then the smallest key text.
        F.min(F.when(F.col("k").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("k")))).alias("top"),
    )
    # One row per topic partition, so the table-wide total is a tiny window.
    total = F.sum("records").over(Window.partitionBy())
    return per_partition.select(
        "topic",
        "partition",
        "records",
        (F.col("records") / total).alias("share"),
        "distinct_keys",
        "null_keys",
        F.col("top.k").alias("top_key"),
        (-F.col("top.neg")).alias("top_key_records"),
    )


def event_type_profile(topic_events: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Records per raw event type text, for the topic and the CSV files."""
    both = topic_events.select(F.lit("topic").alias("source"), "event_type").unionByName(
        csv_rows.select(F.lit("csv").alias("source"), "event_type")
    )
    counted = (
        F.when(M.is_click(), F.lit("click")).when(M.is_impression(), F.lit("impression"))
    )
    return both.groupBy("source", "event_type").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "counted_as", counted
    )


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """One row per catalog row and broken rule: cpc, ctr, ad_id pattern, duplicate id."""
    prefix = F.concat(F.lit("ad_"), F.col("campaign_id"), F.lit("_"))
    suffix = F.substring(F.col("ad_id"), F.length(prefix) + 1, 1 << 30)
    id_ok = F.coalesce(F.startswith("ad_id", prefix) & suffix.rlike(r"^[0-9]+\z"), F.lit(False))
    counted = catalog.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("ad_id")))
    rules = F.array(
        F.when(F.col("cpc").isNull() | (F.col("cpc") <= 0), F.lit("cpc")),
        F.when(F.col("ctr").isNull() | (F.col("ctr") < 0) | (F.col("ctr") > 1) | F.isnan("ctr"), F.lit("ctr")),
        F.when(~id_ok, F.lit("ad_id")),
        F.when(F.col("_copies") > 1, F.lit("duplicate")),
    )
    return counted.select("ad_id", "campaign_id", F.explode(F.array_compact(rules)).alias("rule"))


def cost_mismatch_clicks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog ad: clicks whose reported cost is missing or differs from the catalog price."""
    per_cost = (
        events.where(M.is_click())
        .groupBy("campaign_id", "ad_id", "cost_per_click")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    priced = per_cost.join(catalog.select("ad_id", "campaign_id", "cpc"), ["ad_id", "campaign_id"])
    return priced.groupBy("campaign_id", "ad_id", "cpc").agg(
        F.sum("n").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("cost_per_click").isNull(), F.col("n"))), F.lit(0)).alias("missing_cost"),
        F.coalesce(
            F.sum(F.when(F.col("cost_per_click").isNotNull() & (F.col("cost_per_click") != F.col("cpc")), F.col("n"))),
            F.lit(0),
        ).alias("wrong_cost"),
        F.coalesce(F.sum(F.col("cost_per_click") * F.col("n")), F.lit(0)).cast("decimal(38,6)").alias("reported_cost"),
    ).select(
        "campaign_id",
        "ad_id",
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("missing_cost").cast("bigint").alias("missing_cost"),
        F.col("wrong_cost").cast("bigint").alias("wrong_cost"),
        "reported_cost",
        (F.col("cpc") * F.col("clicks")).cast("decimal(38,6)").alias("catalog_cost"),
    )


def ad_ctr_vs_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog ad (with or without traffic): observed CTR against the catalog's click probability."""
    per_ad = events.groupBy("campaign_id", "ad_id").agg(
        M.click_count().alias("c"), M.impression_count().alias("i")
    )
    joined = catalog.select("ad_id", "campaign_id", "ctr").join(per_ad, ["ad_id", "campaign_id"], "left")
    clicks = F.coalesce("c", F.lit(0))
    inter = clicks + F.coalesce("i", F.lit(0))
    observed = F.lit(100.0) * M.ratio(clicks, inter)
    return joined.select(
        "campaign_id",
        "ad_id",
        clicks.alias("clicks"),
        inter.alias("interactions"),
        observed.alias("observed_ctr"),
        (F.col("ctr") * 100).alias("catalog_ctr"),
        (observed - F.col("ctr") * 100).alias("difference"),
    )
