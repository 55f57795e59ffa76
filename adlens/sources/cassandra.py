"""Cassandra tables as the destination of stored metric rows.

A Cassandra write is an upsert on the primary key; with (batch_id and the
group ids) in the key, a replayed batch overwrites its own rows.  Cassandra
rejects NULL key columns, so rows with a NULL campaign or ad id must be
dropped first.  Needs the Spark Cassandra connector on the classpath.
"""

from pyspark.sql import DataFrame

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


class CassandraTable:
    def __init__(self, keyspace: str, table: str, **options):
        self.keyspace = keyspace
        self.table = table
        self.options = {k: str(v) for k, v in options.items()}

    def write_options(self) -> dict:
        return {"keyspace": self.keyspace, "table": self.table, **self.options}

    def upsert(self, df: DataFrame) -> None:
        df.write.format(CASSANDRA_FORMAT).options(**self.write_options()).mode("append").save()
