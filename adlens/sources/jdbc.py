"""Relational databases over JDBC, as the destination of stored metric rows.

``JdbcTable`` appends rows and can read back the rows of one stored batch,
which is what the exactly-once writer needs: before appending a batch it
anti-joins against what that batch already stored, so a replay after a
partial write adds only the missing rows.  The JDBC driver jar of the
database must be on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession


class JdbcTable:
    def __init__(self, url: str, table: str, properties: dict, batchsize: int = 10000, num_partitions=None):
        self.url = url
        self.table = table
        self.properties = dict(properties)
        self.batchsize = batchsize
        self.num_partitions = num_partitions

    def write_options(self) -> dict:
        options = {"url": self.url, "dbtable": self.table, "batchsize": str(self.batchsize), **self.properties}
        if self.num_partitions:
            options["numPartitions"] = str(self.num_partitions)
        return options

    def append(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self.write_options()).mode("append").save()

    def create_if_missing(self, df: DataFrame) -> None:
        """Create the table with the columns of ``df`` unless it exists; appending no rows does just that."""
        self.append(df.limit(0))

    def stored_batch(self, spark: SparkSession, pipeline_id: str, batch_id: int, columns: list) -> DataFrame:
        """Rows already stored for one (pipeline, batch); the filter runs in the database."""
        cols = ", ".join(columns)
        query = (
            f"SELECT {cols} FROM {self.table} "
            f"WHERE pipeline_id = '{pipeline_id.replace(chr(39), chr(39) * 2)}' AND batch_id = {int(batch_id)}"
        )
        return spark.read.format("jdbc").options(url=self.url, query=query, **self.properties).load()
