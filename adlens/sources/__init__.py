"""Readers and writers: stored tables, Kafka topics, CSV files, JDBC and Cassandra."""
