"""Alerts for campaigns whose spend on a day has reached their budget, raised by a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.timebuckets import utc_day
from adlens.operators import decode
from adlens.streaming.metrics_stream import stamp_batch_time
from adlens.streaming.tables import claim_table, read_partitioned

COLUMNS = "campaign_id string, day date, daily_budget decimal(18,6), spend_at_alert decimal(38,6), raised_at timestamp"


def daily_spend_state(records: DataFrame) -> DataFrame:
    """Click spend per campaign and UTC day of arrival, kept as streaming state.

    A batch's clicks are summed in each task first, so a campaign that holds much
    of the traffic reaches the state as a few rows.
    """
    events = decode.parse_records(records)
    paid = events.where(M.is_click() & (F.col("cost_per_click") > 0) & F.col("campaign_id").isNotNull())
    spend = paid.groupBy("campaign_id", utc_day("arrival_time").alias("day")).agg(F.sum("cost_per_click").alias("spend"))
    return stamp_batch_time(spend)


class BudgetAlerts:
    """``foreachBatch`` callback that stores one alert per campaign and day.

    The alerts of a batch have a folder of their own, and only those of earlier
    batches count as raised. A replayed batch therefore writes the same alerts
    again in the same place. ``budgets`` is read anew for every batch, so changed
    budgets apply from the next one.
    """

    def __init__(self, path: str, budgets: DataFrame):
        self.path = path.rstrip("/")
        self.budgets = budgets.select("campaign_id", "daily_budget")

    def __call__(self, spend: DataFrame, batch_id: int) -> None:
        spark = spend.sparkSession
        due = spend.join(self.budgets, "campaign_id").where(F.col("spend") >= F.col("daily_budget")).select(
            "campaign_id", "day", F.col("daily_budget").cast("decimal(18,6)"),
            F.col("spend").cast("decimal(38,6)").alias("spend_at_alert"), F.col("timestamp").alias("raised_at"))
        raised = read_partitioned(spark, self.path, columns=spark.createDataFrame([], f"{COLUMNS}, batch_id bigint").schema)
        new = due.join(raised.where(F.col("batch_id") < batch_id), ["campaign_id", "day"], "left_anti").persist()
        try:
            if not new.isEmpty():
                new.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        finally:
            new.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts so far."""
        columns = spark.createDataFrame([], COLUMNS).schema
        return read_partitioned(spark, self.path, columns=columns).select(*columns.names)


def start_budget_alerts(records: DataFrame, alerts: BudgetAlerts, checkpoint: str,
                        available_now: bool = False, trigger: str = "5 seconds"):
    """Raise alerts for a record stream; returns the ``StreamingQuery``.

    The spend of each day lives in the state store and continues after a restart
    from ``checkpoint``. Batches only emit the campaigns whose spend changed.
    """
    claim_table(records.sparkSession, alerts.path, checkpoint)
    w = daily_spend_state(records).writeStream.outputMode("update").foreachBatch(alerts).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)).start()
