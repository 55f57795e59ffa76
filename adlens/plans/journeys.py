"""Jobs over typed events that follow single users."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import sketches
from adlens.operators.change_points import ctr_change_points as change_points
from adlens.operators.rings import click_rings as rings
from adlens.plans.topic_metrics import topic_events
from adlens.sources import tables


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.JOURNEY_EVENTS)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def campaign_audience_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users each campaign kept, won and lost week by week, told from daily summaries that are stored first."""
    work = tables.new_work_dir(spark, "campaign_audience_churn")
    return sketches.audience_churn(_stored(sketches.daily_audiences(_events(spark, base_dir)), f"{work}/daily_audiences"))


def delivery_delay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long events took to reach the topic per hour and day, told from hourly summaries that are stored first."""
    work = tables.new_work_dir(spark, "delivery_delay_history")
    return sketches.delay_history(_stored(sketches.hourly_delays(topic_events(spark, base_dir)), f"{work}/hourly_delays"))


def ctr_change_points(spark: SparkSession, base_dir: str, penalty: float = 5.0) -> DataFrame:
    """Days on which a campaign's click-through rate changed lastingly, copies of an event counted once."""
    columns = ["event_id", "event_type", "campaign_id", "event_time"]
    return change_points(_events(spark, base_dir).select(*columns).dropDuplicates(["event_id"]), penalty)


def click_rings(spark: SparkSession, base_dir: str, least: int = 7) -> DataFrame:
    """Rings of users who click the same ads, a sign of organised click fraud."""
    return rings(_events(spark, base_dir), least)
