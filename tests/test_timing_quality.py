import pytest

from adlens.plans import quality as qu
from adlens.plans import timing as ti
from adlens.plans.event_sql import WITH_EVENTS
from tests.conftest import assert_same_rows, duck

CASES = [
    (ti.late_event_report, ti.LATE_EVENT_REPORT_SQL),
    (ti.event_lag_stats, ti.EVENT_LAG_STATS_SQL),
    (ti.first_last_seen_per_ad, ti.FIRST_LAST_SEEN_PER_AD_SQL),
    (ti.campaign_hour_of_day_profile, ti.CAMPAIGN_HOUR_OF_DAY_PROFILE_SQL),
    (ti.sliding_window_campaign_ctr, ti.SLIDING_WINDOW_CAMPAIGN_CTR_SQL),
    (ti.hourly_click_anomalies, ti.HOURLY_CLICK_ANOMALIES_SQL),
    (ti.backfill_metric_history, ti.BACKFILL_METRIC_HISTORY_SQL),
    (ti.backfill_ad_metric_history, ti.BACKFILL_AD_METRIC_HISTORY_SQL),
    (ti.campaign_daily_event_metrics, ti.CAMPAIGN_DAILY_EVENT_METRICS_SQL),
    (qu.validate_event_records, qu.VALIDATE_EVENT_RECORDS_SQL),
    (qu.orphan_ad_events, qu.ORPHAN_AD_EVENTS_SQL),
    (qu.key_value_mismatch, qu.KEY_VALUE_MISMATCH_SQL),
    (qu.duplicate_event_report, qu.DUPLICATE_EVENT_REPORT_SQL),
    (qu.offset_gap_report, qu.OFFSET_GAP_REPORT_SQL),
    (qu.partition_skew_report, qu.PARTITION_SKEW_REPORT_SQL),
    (qu.event_type_profile, qu.EVENT_TYPE_PROFILE_SQL),
    (qu.catalog_validation, qu.CATALOG_VALIDATION_SQL),
    (qu.cost_mismatch_clicks, qu.COST_MISMATCH_CLICKS_SQL),
    (qu.ad_ctr_vs_catalog, qu.AD_CTR_VS_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_lag_quantiles_rank_within_one_percent(spark, request, which):
    base = request.getfixturevalue(which)
    lag = "(epoch_us(arrival_time) - epoch_us(event_time_us)) / 1000000.0"
    rows = duck(base).execute(
        WITH_EVENTS + f" SELECT campaign_id, list({lag} ORDER BY {lag}) FROM events "
        "WHERE event_time_us IS NOT NULL GROUP BY 1"
    ).fetchall()
    lags = {k: v for k, v in rows}
    got = ti.approx_event_lag_quantiles(spark, base).collect()
    assert {r.campaign_id for r in got} == set(lags)
    for r in got:
        values = lags[r.campaign_id]
        n = len(values)
        assert r.timed == n
        for q, v in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            assert any(abs(x - v) < 1e-6 for x in values)
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_offset_gaps_cross_chunk_boundaries(spark):
    from adlens.operators.quality import offset_gap_report

    offsets = [0, 1, 2, 5, 6, 1023, 1024, 1030, 4000, 4000, 4001]
    rows = [("t", 0, o) for o in offsets] + [("t", 1, 7), ("t", 1, 9)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in offset_gap_report(df, chunk=16).collect())
    assert got == [
        ("t", 0, 2, 5, 2),
        ("t", 0, 6, 1023, 1016),
        ("t", 0, 1024, 1030, 5),
        ("t", 0, 1030, 4000, 2969),
        ("t", 1, 7, 9, 1),
    ]
