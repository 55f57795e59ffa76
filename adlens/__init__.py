"""adlens: advertising click and impression analytics on Apache Spark.

The package turns raw event records (from a Kafka topic, CSV files or stored
snapshots of either) into campaign and ad metrics, keeps a metric history
that survives restarts without double counting, and answers total, trend,
audience and data-quality questions over that history.  Every function takes
and returns Spark DataFrames, so batch jobs and Structured Streaming jobs
share one implementation.  Nothing starts a Spark session on import.
"""

__version__ = "0.1.0"
