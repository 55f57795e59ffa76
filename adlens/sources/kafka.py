"""Kafka topics as sources and sinks.

Records keep Kafka's own schema (key, value, topic, partition, offset,
timestamp, timestampType).  The ``kafka`` format needs the
``spark-sql-kafka`` package on the classpath; without it ``load``/``save``
fail with Spark's "data source not found" error.
"""

from pyspark.sql import DataFrame, SparkSession


def kafka_source_options(servers: str, topic: str, starting_offsets: str = "earliest", **extra) -> dict:
    """Options of a subscription to one topic (earliest offsets on a first start, no rate cap).

    Pass ``maxOffsetsPerTrigger`` to bound batch size and ``minPartitions``
    to split a hot topic partition over several tasks.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    options.update({k: str(v) for k, v in extra.items()})
    return options


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", **extra) -> DataFrame:
    """A streaming DataFrame of the topic's records."""
    return spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, starting_offsets, **extra)).load()


def read_kafka_batch(spark: SparkSession, servers: str, topic: str, **extra) -> DataFrame:
    """A bounded snapshot of the topic, earliest to latest offsets."""
    options = kafka_source_options(servers, topic, "earliest", **extra)
    options.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**options).load()


def kafka_sink_options(servers: str, topic: str, **extra) -> dict:
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    options.update({k: str(v) for k, v in extra.items()})
    return options


def write_kafka(records: DataFrame, servers: str, topic: str, **extra) -> None:
    """Publish ``key``/``value`` records to a topic (batch write).

    Records keyed by campaign id land in one topic partition per campaign.
    """
    records.select("key", "value").write.format("kafka").options(**kafka_sink_options(servers, topic, **extra)).save()


def write_kafka_stream(records: DataFrame, servers: str, topic: str, checkpoint: str, **extra):
    """Start a streaming publication of ``key``/``value`` records; returns the query."""
    return (
        records.select("key", "value")
        .writeStream.format("kafka")
        .options(**kafka_sink_options(servers, topic, **extra))
        .option("checkpointLocation", checkpoint)
        .start()
    )
