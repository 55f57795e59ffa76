"""Stored Parquet tables and the shared work folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORDS = "ad_event_records"
EVENT_CSV = "ad_event_csv"
AD_CATALOG = "ad_catalog"
CAMPAIGN_BUDGETS = "campaign_budgets"
JOURNEY_EVENTS = "ad_journey_events"
CAMPAIGN_HISTORY = "campaign_metric_rows"
AD_HISTORY = "ad_metric_rows"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Stream checkpoints and intermediate tables go below it, so that any
    executor can read them after another one is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or object storage)"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared work root for one run."""
    return f"{work_root(spark)}/adlens/{purpose}-{uuid.uuid4().hex[:12]}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_bytes_per_trigger: str = None) -> DataFrame:
    """A stored table as a file stream. A micro-batch takes all new files unless the caller bounds its bytes.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder is streamed from the folder.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
