"""Decode the topic once into a typed, day-partitioned events table.

Every report over the topic starts from the same decoded columns.  On a
large topic it pays to decode the JSON once and run the reports over the
typed table, whose Parquet columns are pruned and filtered at the scan and
whose ``event_day`` partitions let a date-bounded report read only its days.
Every operator in ``adlens.operators`` accepts this table where it accepts
``parse_records`` output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.timebuckets import utc_day
from adlens.operators import decode
from adlens.sources import tables

DECODED_COLUMNS = (
    "topic", "partition", "offset", "arrival_time", "key", "key_text", "value", "timestampType",
    "event_id", "event_time", "event_time_us", "event_type", "user_id", "ad_id", "campaign_id",
    "cost_per_click", "timestamp_text", "cost_text",
)


def decoded_events(records: DataFrame) -> DataFrame:
    """Decoded records with an ``event_day`` partition column (NULL event times go to their own partition)."""
    parsed = decode.parse_records(records)
    return parsed.select(*DECODED_COLUMNS, utc_day("event_time").alias("event_day"))


def write_decoded_events(spark: SparkSession, base_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Decode the stored records once and write them partitioned by UTC event day.

    The write is repartitioned by day and a hash of the record position, so
    each day's files are written by many tasks and no task holds a whole
    day, even when one campaign dominates it.
    """
    records = tables.read_table(spark, base_dir, tables.TOPIC_RECORDS)
    out = decoded_events(records)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64("partition", "offset"), F.lit(parts))
    out.repartition(parts, "event_day", spread).write.mode(mode).partitionBy("event_day").parquet(out_path)


def read_decoded_events(spark: SparkSession, path: str) -> DataFrame:
    """The decoded events table written by ``write_decoded_events``."""
    return spark.read.parquet(path)
