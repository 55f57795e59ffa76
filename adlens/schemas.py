"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

# The seven top-level fields of an event message, in the producer's order.
EVENT_FIELDS = (
    "event_id",
    "timestamp",
    "event_type",
    "user_id",
    "ad_id",
    "campaign_id",
    "cost_per_click",
)

# The six columns of an event CSV file, in the producer's order.
CSV_COLUMNS = ("event_id", "event_type", "user_id", "ad_id", "campaign_id", "cost_per_click")

MONEY = T.DecimalType(18, 6)

# One record as a Kafka source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

EVENT_CSV = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])

AD_CATALOG = T.StructType(
    [
        T.StructField("ad_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("cpc", MONEY),
        T.StructField("ctr", T.DoubleType()),
    ]
)

# A decoded event, as the metric jobs see it.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("cost_per_click", MONEY),
    ]
)


def metric_columns(prefix: str) -> list:
    """Measure columns of a stored metric row, e.g. campaign_clicks ... campaign_ctr."""
    return [
        T.StructField(f"{prefix}_clicks", T.LongType()),
        T.StructField(f"{prefix}_impressions", T.LongType()),
        T.StructField(f"{prefix}_cost", T.DoubleType()),
        T.StructField(f"{prefix}_interactions", T.LongType()),
        T.StructField(f"{prefix}_ctr", T.DoubleType()),
    ]


CAMPAIGN_METRIC_ROW = T.StructType(
    [T.StructField("campaign_id", T.StringType())]
    + metric_columns("campaign")
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("pipeline_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

AD_METRIC_ROW = T.StructType(
    [T.StructField("campaign_id", T.StringType()), T.StructField("ad_id", T.StringType())]
    + metric_columns("ad")
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("pipeline_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
