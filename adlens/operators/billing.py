"""Spend against budgets, and invoices for distinct clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.timebuckets import utc_day

AMOUNT = "decimal(38,6)"


def budget_pacing(events: DataFrame, budgets: DataFrame) -> DataFrame:
    """Daily click spend per campaign beside its daily budget, with both to date.

    Days are UTC days of arrival. Every campaign with a budget row or a click has
    a row for each day on which the topic has any record.
    """
    clicks = events.where(M.is_click() & F.col("campaign_id").isNotNull())
    spend = clicks.groupBy("campaign_id", utc_day("arrival_time").alias("day")).agg(
        F.coalesce(F.sum("cost_per_click"), F.lit(0)).cast(AMOUNT).alias("daily_spend"))
    days = events.select(F.collect_set(utc_day("arrival_time"))).scalar()  # one value per calendar day
    campaigns = budgets.select("campaign_id").union(spend.select("campaign_id")).distinct()
    so_far = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = (
        campaigns.select("campaign_id", F.explode(days).alias("day"))
        .join(spend, ["campaign_id", "day"], "left").join(budgets, "campaign_id", "left")
        .withColumn("daily_spend", F.coalesce("daily_spend", F.lit(0)).cast(AMOUNT))
        .withColumn("spend_to_date", F.sum("daily_spend").over(so_far).cast(AMOUNT))
        .withColumn("budget_to_date", (F.col("daily_budget") * F.count(F.lit(1)).over(so_far)).cast(AMOUNT))
    )
    pace = F.col("spend_to_date").cast("double") / F.nullif(F.col("budget_to_date").cast("double"), F.lit(0.0))
    return daily.select("campaign_id", "day", "daily_budget", "daily_spend", "spend_to_date", "budget_to_date",
                        pace.alias("pace"), (F.col("daily_spend") > F.col("daily_budget")).alias("over_budget"))


def distinct_clicks(events: DataFrame) -> DataFrame:
    """Every click once, by month of arrival: the first record of an event id decides.

    Records without an id count once per topic position. Copies are combined in
    each task before the shuffle.
    """
    position = F.struct("topic", "partition", "offset")
    first = F.min(F.struct("arrival_time", "topic", "partition", "offset", "event_type", "campaign_id", "ad_id"))
    counted = events.groupBy("event_id", F.when(F.col("event_id").isNull(), position).alias("position")).agg(first.alias("e"))
    return counted.select("event_id", "e.*").where(M.is_click()).withColumn(
        "month", F.trunc(utc_day("arrival_time"), "month"))


def invoice_lines(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicks per month and catalog ad at the ad's price. Clicks are counted before they meet the catalog."""
    per_ad = clicks.groupBy("month", "campaign_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return per_ad.join(catalog.select("campaign_id", "ad_id", "cpc"), ["campaign_id", "ad_id"]).select(
        "month", "campaign_id", "ad_id", "clicks", F.col("cpc").alias("unit_price"),
        (F.col("cpc") * F.col("clicks")).cast(AMOUNT).alias("amount"))
