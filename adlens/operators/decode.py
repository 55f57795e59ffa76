"""Decode topic records and CSV rows into event columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.parsing import (
    cast_cost,
    epoch_seconds,
    key_to_text,
    payload_to_text,
    seconds_to_timestamp,
    seconds_to_timestamp_micros,
)
from adlens.schemas import EVENT_FIELDS

# Names of the seven message fields once extracted as text; the event's own
# timestamp and cost keep their text form under these names.
RAW_FIELD_NAMES = (
    "event_id",
    "timestamp_text",
    "event_type",
    "user_id",
    "ad_id",
    "campaign_id",
    "cost_text",
)


def extract_json_fields(records: DataFrame, value_col: str = "value", keep=None) -> DataFrame:
    """Extract the seven top-level message fields as text, in one parse per record.

    A missing field or JSON null gives NULL; a value that is not a JSON object
    (truncated text, an array, a bare string) gives NULL in every field.
    ``keep`` lists the record columns to carry along (default: all of them,
    the raw value included; Spark prunes whatever a query does not use).
    """
    keep = list(records.columns) if keep is None else list(keep)
    fields = F.json_tuple(payload_to_text(value_col), *EVENT_FIELDS).alias(*RAW_FIELD_NAMES)
    return records.select(*keep, fields)


def parse_records(records: DataFrame) -> DataFrame:
    """Topic records with their message decoded into typed event columns.

    Adds ``arrival_time`` (the record's append time), ``key_text``, the five
    id and type fields as exact text, ``event_time`` (epoch seconds rounded
    half-up to a second), ``event_time_us`` (kept to the microsecond) and
    ``cost_per_click`` as a decimal.  Every record yields one row; nothing is
    filtered, trimmed or case-folded.
    """
    base = records.withColumnRenamed("timestamp", "arrival_time")
    parsed = extract_json_fields(base)
    # Epoch seconds are computed once in their own projection: the number
    # check is not cheap, and Catalyst keeps a non-trivial column that is
    # used twice instead of inlining it into both timestamps.
    with_secs = parsed.withColumn("_secs", epoch_seconds("timestamp_text"))
    return with_secs.select(
        *[c for c in parsed.columns if c not in ("timestamp_text", "cost_text")],
        key_to_text("key").alias("key_text"),
        seconds_to_timestamp("_secs").alias("event_time"),
        seconds_to_timestamp_micros("_secs").alias("event_time_us"),
        cast_cost("cost_text").alias("cost_per_click"),
        "timestamp_text",
        "cost_text",
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Queryable table of every record: position, key text and typed event columns."""
    return parse_records(records).select(
        "partition",
        "offset",
        F.col("key_text").alias("key"),
        "event_id",
        "event_time",
        "event_type",
        "user_id",
        "ad_id",
        "campaign_id",
        "cost_per_click",
    )


def events_from_records(records: DataFrame) -> DataFrame:
    """The event columns the metric jobs aggregate, one row per record."""
    return parse_records(records).select(
        "event_id", "event_time", "event_type", "user_id", "ad_id", "campaign_id", "cost_per_click"
    )
