"""Options and record shapes of the external connectors (no live service is used)."""

import pytest

from adlens.sources import cassandra, jdbc, kafka


def test_kafka_source_options():
    opts = kafka.kafka_source_options("broker:9092", "ad_events", maxOffsetsPerTrigger=5000, minPartitions=64)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ad_events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5000",
        "minPartitions": "64",
    }


def test_kafka_without_connector_fails_clearly(spark):
    try:
        kafka.read_kafka(spark, "broker:9092", "ad_events")
    except Exception as exc:
        assert "kafka" in str(exc).lower()
    else:
        pytest.skip("a Kafka connector is installed")


def test_jdbc_options_and_batch_query():
    table = jdbc.JdbcTable("jdbc:postgresql://db/ads", "metrics.campaign", {"user": "u", "driver": "org.postgresql.Driver"},
                           batchsize=500, num_partitions=4)
    opts = table.write_options()
    assert opts["dbtable"] == "metrics.campaign" and opts["batchsize"] == "500" and opts["numPartitions"] == "4"
    assert opts["driver"] == "org.postgresql.Driver"


def test_cassandra_options():
    t = cassandra.CassandraTable("ads", "ad_metrics", consistencyLevel="LOCAL_QUORUM")
    assert t.write_options() == {"keyspace": "ads", "table": "ad_metrics", "consistencyLevel": "LOCAL_QUORUM"}
    assert cassandra.CASSANDRA_FORMAT == "org.apache.spark.sql.cassandra"


def test_csv_round_trip_keeps_text(spark, tmp_path):
    from adlens.sources import csv_files

    # Rows made up for the test: padding, quotes, separators and line breaks.
    rows = [("e1", "click", " user ", "ad_1", "camp,1", '1.5"'), ("e2", "impression", "u2", "ad\n2", None, None)]
    df = spark.createDataFrame(rows, "event_id string, event_type string, user_id string, ad_id string, campaign_id string, cost_per_click string")
    path = str(tmp_path / "csv")
    csv_files.write_events_csv(df, path)
    with pytest.raises(Exception):
        csv_files.write_events_csv(df, path)
    csv_files.write_events_csv(df, path, mode="overwrite")
    back = csv_files.read_events_csv(spark, path).orderBy("event_id").collect()
    assert [tuple(r) for r in back] == rows


def test_csv_batch_read_takes_columns_by_header_name(spark, tmp_path):
    from adlens.sources import csv_files

    # A made-up file whose header lists the six columns in another order.
    folder = tmp_path / "reordered"
    folder.mkdir()
    (folder / "part-0.csv").write_text(
        "cost_per_click,campaign_id,ad_id,user_id,event_type,event_id\n1.5,camp_1,ad_camp_1_1,user_1,click,e1\n"
    )
    rows = [tuple(r) for r in csv_files.read_events_csv(spark, str(folder)).collect()]
    assert rows == [("e1", "click", "user_1", "ad_camp_1_1", "camp_1", "1.5")]
    (tmp_path / "short").mkdir()
    (tmp_path / "short" / "part-0.csv").write_text("event_id,event_type\ne1,click\n")
    with pytest.raises(Exception, match="without one header"):
        csv_files.read_events_csv(spark, str(tmp_path / "short")).collect()
