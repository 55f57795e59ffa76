"""Command line: run a stored-table job, or the streaming metrics job from Kafka.

    python -m adlens jobs
    python -m adlens run campaign_metrics --data /data/ads --out /data/reports/campaign_metrics
    python -m adlens stream --servers broker:9092 --topic ad_events --out /data/metrics \\
        --checkpoint /data/ckpt/pl-1 --pipeline-id pl-1
    python -m adlens stream ... --jdbc-url jdbc:postgresql://db/ads --jdbc-schema ad_stream --jdbc-user ads
    python -m adlens stream ... --cassandra-keyspace ad_stream
    python -m adlens publish --csv /data/incoming --servers broker:9092 --topic ad_events

The database password is read from the environment variable JDBC_PASSWORD.

Paths may be on any file system Spark can reach.  ``spark-submit`` options
(master, memory, packages such as the Kafka connector) are passed as usual.
"""

import argparse
import importlib
import os

from pyspark.sql import SparkSession

# Job name -> module in adlens.plans that defines a function of that name.
JOB_MODULES = {
    "topic_metrics": [
        "campaign_metrics", "ad_metrics", "campaign_metrics_dedup", "ad_metrics_dedup", "metrics_rollup",
        "ad_share_of_campaign", "top_ads_by_ctr", "campaign_spend_rank", "decode_topic_records",
    ],
    "audience": [
        "user_click_counts", "distinct_users_per_campaign", "reach_frequency", "suspicious_click_users",
        "new_vs_returning_users", "user_sessions", "approx_distinct_users_per_campaign", "approx_daily_reach",
        "heavy_hitter_users", "ad_fatigue_curve",
    ],
    "timing": [
        "late_event_report", "event_lag_stats", "approx_event_lag_quantiles", "first_last_seen_per_ad",
        "campaign_hour_of_day_profile", "sliding_window_campaign_ctr", "hourly_click_anomalies",
        "backfill_metric_history", "backfill_ad_metric_history", "campaign_daily_event_metrics",
    ],
    "quality": [
        "validate_event_records", "orphan_ad_events", "key_value_mismatch", "duplicate_event_report",
        "offset_gap_report", "partition_skew_report", "event_type_profile", "catalog_validation",
        "cost_mismatch_clicks", "ad_ctr_vs_catalog",
    ],
    "ctr_stats": ["ctr_confidence_intervals", "ab_compare_ads", "smoothed_ad_ctr", "sampled_campaign_ctr"],
    "history": [
        "campaign_totals", "ad_totals", "ad_trend", "campaign_trend", "dedup_metric_history",
        "reconcile_campaign_ad_history", "stream_run_summary", "cumulative_campaign_spend",
        "history_gap_report", "day_over_day_ctr_change", "duplicate_batch_report",
    ],
    "csv_jobs": ["batch_metrics_from_csv", "load_event_csv", "price_events", "publish_events_to_topic",
                 "export_events_csv"],
    "billing": ["campaign_budget_pacing", "campaign_invoices"],
    "models": ["ctr_prediction_model", "user_segment_clusters", "forecast_campaign_clicks"],
}


def find_job(name: str):
    for module, names in JOB_MODULES.items():
        if name in names:
            return getattr(importlib.import_module(f"adlens.plans.{module}"), name)
    raise SystemExit(f"unknown job {name!r}; see 'python -m adlens jobs'")


def _session() -> SparkSession:
    return SparkSession.builder.appName("adlens").config("spark.sql.session.timeZone", "UTC").getOrCreate()


def metrics_writer(args):
    """The writer of both metric tables for the destination that the arguments name."""
    from adlens.sources.cassandra import CassandraTable
    from adlens.sources.jdbc import JdbcTable
    from adlens.streaming import metrics_stream as ms
    from adlens.streaming.tables import AppendOnceTable, BatchPartitionedTable

    names = {"campaign_metrics": ["campaign_id"], "ad_metrics": ["campaign_id", "ad_id"]}
    if args.jdbc_url:
        login = {"user": args.jdbc_user, "password": os.environ.get("JDBC_PASSWORD"), "driver": args.jdbc_driver}
        login = {k: v for k, v in login.items() if v}
        prefix = f"{args.jdbc_schema}." if args.jdbc_schema else ""
        stores = [AppendOnceTable(JdbcTable(args.jdbc_url, prefix + name, login), keys) for name, keys in names.items()]
        return ms.MetricsWriter(*ms.append_once_sinks(*stores, args.pipeline_id), pipeline_id=args.pipeline_id)
    if args.cassandra_keyspace:
        stores = [CassandraTable(args.cassandra_keyspace, name) for name in names]
        return ms.MetricsWriter(*ms.upsert_sinks(*stores), pipeline_id=args.pipeline_id, drop_null_ids=True)
    stores = [BatchPartitionedTable(f"{args.out}/{name}") for name in names]
    return ms.MetricsWriter(*ms.partitioned_sinks(*stores), pipeline_id=args.pipeline_id)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="adlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the stored-table jobs")
    run = sub.add_parser("run", help="run one job over stored tables and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder; must not exist unless --replace is given")
    run.add_argument("--replace", action="store_true", help="replace an existing output folder")
    dec = sub.add_parser("decode", help="decode the stored topic once into a day-partitioned events table")
    dec.add_argument("--data", required=True)
    dec.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="stream a Kafka topic into per-batch metric tables")
    stream.add_argument("--servers", required=True)
    stream.add_argument("--topic", required=True)
    to = stream.add_mutually_exclusive_group(required=True)
    to.add_argument("--out", help="folder for the campaign_metrics and ad_metrics tables")
    to.add_argument("--jdbc-url", help="database for the two tables, which are created if they are missing")
    to.add_argument("--cassandra-keyspace", help="keyspace that holds the two tables")
    stream.add_argument("--jdbc-schema")
    stream.add_argument("--jdbc-user")
    stream.add_argument("--jdbc-driver")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder of this pipeline")
    stream.add_argument("--pipeline-id", required=True, help="a new id for every new checkpoint")
    stream.add_argument("--trigger", default="5 seconds")
    stream.add_argument("--max-offsets-per-trigger", type=int)
    publish = sub.add_parser("publish", help="publish event CSV files to a Kafka topic")
    publish.add_argument("--csv", required=True)
    publish.add_argument("--servers", required=True)
    publish.add_argument("--topic", required=True)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for names in JOB_MODULES.values():
            for name in names:
                print(name)
        return
    spark = _session()
    if args.command == "run":
        mode = "overwrite" if args.replace else "errorifexists"
        find_job(args.job)(spark, args.data).write.mode(mode).parquet(args.out)
        return
    if args.command == "decode":
        from adlens.plans.decoded import write_decoded_events

        write_decoded_events(spark, args.data, args.out)
        return
    if args.command == "publish":
        from adlens.plans.csv_jobs import publish_csv_to_kafka

        publish_csv_to_kafka(spark, args.csv, args.servers, args.topic)
        return
    from adlens.sources.kafka import read_kafka
    from adlens.streaming import metrics_stream as ms

    extra = {}
    if args.max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = args.max_offsets_per_trigger
    records = read_kafka(spark, args.servers, args.topic, **extra)
    writer = metrics_writer(args)
    ms.start_pipeline(ms.event_stream(records), writer, args.checkpoint, trigger=args.trigger).awaitTermination()


if __name__ == "__main__":
    main()
