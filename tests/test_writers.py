"""The writing steps: every input row lands in exactly one output, and outputs read back."""

from pyspark.sql import functions as F

from adlens.plans import csv_jobs, history, quality, timing, topic_metrics
from adlens.sources import csv_files, tables
from tests.conftest import assert_same_rows, duck


def test_validated_records_split_into_clean_and_quarantine(spark, odd_dir, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    quality.write_validated_records(spark, odd_dir, clean, bad)
    total = tables.read_table(spark, odd_dir, tables.TOPIC_RECORDS).count()
    c, q = spark.read.parquet(clean), spark.read.parquet(bad)
    assert c.count() + q.count() == total
    assert q.where(F.col("reason") == "ok").count() == 0 and "reason" not in c.columns
    reasons = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    want = dict(duck(odd_dir).execute(
        f"SELECT reason, count(*) FROM ({quality.VALIDATE_EVENT_RECORDS_SQL}) WHERE reason <> 'ok' GROUP BY 1"
    ).fetchall())
    assert reasons == want


def test_loaded_csv_files_split_into_valid_and_quarantine(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "csv")
    rows = tables.read_table(spark, odd_dir, tables.EVENT_CSV)
    csv_files.write_events_csv(rows, folder)
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    csv_jobs.write_loaded_event_csv(spark, folder, valid, bad)
    v, q = spark.read.parquet(valid), spark.read.parquet(bad)
    assert v.count() + q.count() == rows.count()
    assert q.where(F.col("reason").isNull()).count() == 0


def test_csv_metrics_are_written_with_ad_metrics_alongside(spark, sf_dir, tmp_path):
    folder = str(tmp_path / "csv")
    csv_files.write_events_csv(tables.read_table(spark, sf_dir, tables.EVENT_CSV), folder)
    out = str(tmp_path / "metrics")
    csv_jobs.write_batch_metrics_from_csv(spark, folder, out)
    assert_same_rows(spark.read.parquet(f"{out}/campaign_metrics"), duck(sf_dir), csv_jobs.BATCH_METRICS_FROM_CSV_SQL)
    ads = spark.read.parquet(f"{out}/ad_metrics")
    camp = spark.read.parquet(f"{out}/campaign_metrics")
    assert ads.agg(F.sum("ad_clicks")).first()[0] == camp.agg(F.sum("campaign_clicks")).first()[0]


def test_backfilled_history_tables_share_buckets(spark, sf_dir, tmp_path):
    out = str(tmp_path / "history")
    timing.write_backfilled_history(spark, sf_dir, out)
    assert_same_rows(spark.read.parquet(f"{out}/campaign_metric_history"), duck(sf_dir), timing.BACKFILL_METRIC_HISTORY_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/ad_metric_history"), duck(sf_dir), timing.BACKFILL_AD_METRIC_HISTORY_SQL)


def test_deduplicated_history_is_written_as_a_new_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "dedup")
    history.write_dedup_metric_history(spark, odd_dir, out)
    assert_same_rows(spark.read.parquet(out), duck(odd_dir), history.DEDUP_METRIC_HISTORY_SQL)


def test_campaign_and_ad_metrics_agree_on_totals(spark, odd_dir):
    camp = topic_metrics.campaign_metrics(spark, odd_dir).agg(F.sum("campaign_clicks"), F.sum("campaign_impressions"))
    ads = topic_metrics.ad_metrics(spark, odd_dir).agg(F.sum("ad_clicks"), F.sum("ad_impressions"))
    assert tuple(camp.first()) == tuple(ads.first())
