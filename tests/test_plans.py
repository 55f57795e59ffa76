"""Physical plans keep the properties the jobs rely on at scale."""

from adlens.plans import audience, quality, topic_metrics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_aggregate_before_the_shuffle_and_prune_the_scan(spark, sf_dir):
    df = topic_metrics.campaign_metrics(spark, sf_dir)
    df.count()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "partial_count" in text and "partial_sum" in text
    assert "ReadSchema: struct<value:binary>" in text


def test_dedup_reads_the_records_once(spark, sf_dir):
    text = topic_metrics.campaign_metrics_dedup(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 1


def test_distinct_users_avoid_expand(spark, sf_dir):
    text = audience.distinct_users_per_campaign(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in text


def test_catalog_is_not_force_broadcast(spark, sf_dir):
    text = quality.orphan_ad_events(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in text.lower()
