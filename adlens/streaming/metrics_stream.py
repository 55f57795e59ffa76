"""The streaming metrics job: decode records, and per micro-batch compute and store
campaign and ad metrics exactly once.

Each batch's rows are stamped with the batch's processing time, taken from
``current_timestamp()`` inside the streaming plan: Structured Streaming
records that time in the offset log, so a replayed batch carries the same
stamp as its first attempt.  Inside ``foreachBatch`` the batch is
aggregated once to unrounded per-ad partials, which are persisted (they are
small) and rolled up to campaigns; both tables are written campaigns first,
then ads.  An empty batch writes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators import decode, metrics

DEFAULT_TRIGGER = "5 seconds"


def stamp_batch_time(df: DataFrame, at=None) -> DataFrame:
    """Add ``timestamp``: the processing time (or ``at``) rounded half-up to a whole second."""
    now = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    secs = F.round(F.unix_micros(now) / F.lit(1_000_000.0), 0).cast("bigint")
    return df.withColumn("timestamp", F.timestamp_seconds(secs))


def event_stream(records: DataFrame) -> DataFrame:
    """Decoded events of a record stream, with the batch stamp, keeping only the columns the metrics use."""
    events = decode.parse_records(records).select("event_type", "ad_id", "campaign_id", "cost_per_click")
    return stamp_batch_time(events)


class MetricsWriter:
    """``foreachBatch`` callback writing one batch's campaign and ad metric rows.

    ``campaign_sink`` and ``ad_sink`` are callables ``(df, batch_id)``; see
    ``partitioned_sinks``, ``append_once_sinks`` and ``upsert_sinks``.
    ``pipeline_id`` names the stream; a new checkpoint needs a new id,
    since batch ids restart with it.
    """

    def __init__(self, campaign_sink, ad_sink, pipeline_id: str, drop_null_ids: bool = False):
        self.campaign_sink = campaign_sink
        self.ad_sink = ad_sink
        self.pipeline_id = pipeline_id
        self.drop_null_ids = drop_null_ids

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.drop_null_ids:
            batch = batch.where(F.col("campaign_id").isNotNull() & F.col("ad_id").isNotNull())
        # One pass over the batch: the per-ad partials are small and cached;
        # an empty batch has no partials and writes nothing.
        partials = batch.groupBy("timestamp", "campaign_id", "ad_id").agg(*metrics.metric_aggregates("ad")).persist()
        try:
            if partials.isEmpty():
                return
            ids = [F.lit(self.pipeline_id).alias("pipeline_id"), F.lit(batch_id).cast("bigint").alias("batch_id")]
            camp = partials.groupBy("timestamp", "campaign_id").agg(
                F.sum("ad_clicks").alias("campaign_clicks"),
                F.sum("ad_impressions").alias("campaign_impressions"),
                F.sum("ad_cost_exact").alias("campaign_cost_exact"),
            )
            camp = metrics.finish_metrics(camp, ["campaign_id"], "campaign", extra=["timestamp"])
            ad = metrics.finish_metrics(partials, ["campaign_id", "ad_id"], "ad", extra=["timestamp"])
            self.campaign_sink(camp.select("*", *ids), batch_id)
            self.ad_sink(ad.select("*", *ids), batch_id)
        finally:
            partials.unpersist()


def partitioned_sinks(campaign_table, ad_table):
    """Sinks that replace the batch's partition of two ``BatchPartitionedTable``s."""
    return (lambda df, _: campaign_table.replace_batch(df), lambda df, _: ad_table.replace_batch(df))


def append_once_sinks(campaign_table, ad_table, pipeline_id: str):
    """Sinks that append each batch once to two ``AppendOnceTable``s (e.g. JDBC)."""
    return (
        lambda df, batch_id: campaign_table.append_batch(df, pipeline_id, batch_id),
        lambda df, batch_id: ad_table.append_batch(df, pipeline_id, batch_id),
    )


def upsert_sinks(campaign_table, ad_table):
    """Sinks for stores that upsert on a key including the batch id (e.g. Cassandra)."""
    return (lambda df, _: campaign_table.upsert(df), lambda df, _: ad_table.upsert(df))


def claim_checkpoint(spark, checkpoint: str, pipeline_id: str) -> None:
    """Tie ``checkpoint`` to ``pipeline_id``, refusing one that belongs to another pipeline.

    Batch ids restart with a new checkpoint, so stored rows are told apart
    by pipeline id; sharing a checkpoint between pipelines would let one
    resume from the other's offsets.  The id is kept in a small JSON folder
    beside the checkpoint, which Spark's own files never touch.
    """
    from pyspark.errors import AnalysisException

    marker = f"{checkpoint.rstrip('/')}_pipeline"
    try:
        owner = spark.read.json(marker).first()["pipeline_id"]
    except AnalysisException:
        spark.range(1).select(F.lit(pipeline_id).alias("pipeline_id")).write.json(marker)
        return
    if owner != pipeline_id:
        raise ValueError(
            f"checkpoint {checkpoint} belongs to pipeline {owner!r}, not {pipeline_id!r}; "
            "a new pipeline needs a checkpoint of its own"
        )


def start_pipeline(
    events: DataFrame,
    writer,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str = None,
):
    """Start the metrics stream; returns the ``StreamingQuery``.

    ``checkpoint`` records offsets and commits; a restart resumes after the
    last committed batch.  It must belong to the writer's pipeline (see
    ``claim_checkpoint``).  ``available_now`` processes what is available
    and stops (for backfills and tests); otherwise a processing-time
    trigger runs until stopped.
    """
    pipeline_id = getattr(writer, "pipeline_id", None) or getattr(getattr(writer, "writer", None), "pipeline_id", None)
    if pipeline_id:
        claim_checkpoint(events.sparkSession, checkpoint, pipeline_id)
    w = events.writeStream.outputMode("update").foreachBatch(writer).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()
