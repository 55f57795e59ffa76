import pytest

from adlens import cli


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_run_writes_the_result(spark, sf_dir, tmp_path):
    out = str(tmp_path / "report")
    cli.main(["run", "campaign_metrics", "--data", sf_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_decoded_table_gives_the_same_metrics(spark, sf_dir, tmp_path):
    from adlens.operators import metrics
    from adlens.plans import decoded, topic_metrics

    out = str(tmp_path / "decoded")
    cli.main(["decode", "--data", sf_dir, "--out", out])
    table = decoded.read_decoded_events(spark, out)
    got = metrics.ad_metrics(table)
    want = topic_metrics.ad_metrics(spark, sf_dir)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
    days = table.where("event_day = date'2026-03-10'")
    assert "PartitionFilters: [isnotnull(event_day" in days._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_stream_writers_match_their_destination():
    from types import SimpleNamespace

    none = dict(out=None, jdbc_url=None, cassandra_keyspace=None, jdbc_schema=None, jdbc_user=None, jdbc_driver=None, pipeline_id="p")
    jdbc = cli.metrics_writer(SimpleNamespace(**none | {"jdbc_url": "jdbc:made:up", "jdbc_schema": "s", "jdbc_user": "u"}))
    store = jdbc.ad_sink.__closure__[0].cell_contents.store
    assert store.write_options()["dbtable"] == "s.ad_metrics" and store.write_options()["user"] == "u"
    assert cli.metrics_writer(SimpleNamespace(**none | {"cassandra_keyspace": "k"})).drop_null_ids
    assert not cli.metrics_writer(SimpleNamespace(**none | {"out": "/made/up"})).drop_null_ids
