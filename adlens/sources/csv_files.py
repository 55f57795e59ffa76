"""Event CSV files: reading by header name and writing with a header.

Files hold the six event columns as text.  Writing keeps text exactly as
it is (no trimming, quotes doubled, fields with separators or line breaks
quoted) and writes NULL as an empty field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.schemas import CSV_COLUMNS, EVENT_CSV

_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ = {"header": "true", "escape": '"', "multiLine": "true"}


def read_events_csv(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Event rows from CSV files with a header, every column as text.

    The columns are taken by the names in each file's header, so files may list
    them in any order; every file must name all six. A streaming read, which
    needs its schema before any file arrives, declares the six columns in the
    standard order and rejects a file whose header differs.
    """
    if streaming:
        df = spark.readStream.schema(EVENT_CSV).options(**_READ).option("enforceSchema", "false").csv(path)
        return df.select(*CSV_COLUMNS)
    rows = _positional(spark.read, path).withColumn("_row", F.monotonically_increasing_id())
    headers = rows.groupBy("file_path").agg(F.min("_row").alias("_row")).select("_row")
    return bind_by_header(rows).join(headers, "_row", "left_anti").select(*CSV_COLUMNS)


def _positional(reader, path: str) -> DataFrame:
    """Rows of CSV files as they stand, header lines included, with the file of each."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_CSV_COLUMNS])
    df = reader.schema(schema).options(**{**_READ, "header": "false"}).csv(path)
    return df.select(*RAW_CSV_COLUMNS, F.col("_metadata.file_path").alias("file_path"))


def write_events_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write event rows as CSV with a header.

    By default ``path`` must not exist yet; ``mode="overwrite"`` replaces
    earlier output there.
    """
    df.select(*CSV_COLUMNS).write.mode(mode).options(**_WRITE).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back a CSV folder written by this module, all columns as text."""
    return spark.read.options(**_READ).csv(path)


# Positional column names of a CSV stream read without binding the header.
RAW_CSV_COLUMNS = tuple(f"c{i}" for i in range(len(CSV_COLUMNS)))


def read_events_csv_stream_raw(spark: SparkSession, path: str) -> DataFrame:
    """A CSV folder as a stream of positional text columns, header lines included.

    Each row carries ``file_path``; ``bind_by_header`` later maps the
    columns of every file by that file's own header, so files may list the
    six columns in any order.
    """
    return _positional(spark.readStream, path)


def bind_by_header(raw: DataFrame) -> DataFrame:
    """Map positional CSV columns to the event columns using each file's header row.

    A header row is one whose six values are the six column names in some
    order.  Every file must contain such a row, all in one order; a file
    without one is rejected with an error naming it.  Header rows stay in
    the output as rows whose values equal the column names, so the usual
    header filter drops them.
    """
    values = F.array(*[F.col(c) for c in RAW_CSV_COLUMNS])
    is_header = F.coalesce(F.array_sort(values) == F.array(*[F.lit(c) for c in sorted(CSV_COLUMNS)]), F.lit(False))
    found = raw.groupBy("file_path").agg(F.collect_set(F.when(is_header, values)).alias("orders"))
    order = found.select("file_path", F.when(F.size("orders") == 1, F.col("orders")[0]).otherwise(F.raise_error(F.concat(
        F.lit("CSV file without one header naming all six event columns: "), F.col("file_path")))).alias("order"))
    bound = raw.join(order, "file_path")
    return bound.select(
        *[F.element_at(values, F.array_position(F.col("order"), F.lit(c)).cast("int")).alias(c) for c in CSV_COLUMNS],
        *[c for c in raw.columns if c not in RAW_CSV_COLUMNS and c != "file_path"],
    )
