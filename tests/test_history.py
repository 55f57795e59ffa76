import pytest

from adlens.plans import history as hi
from tests.conftest import assert_same_rows, duck

CASES = [
    (hi.campaign_totals, hi.CAMPAIGN_TOTALS_SQL),
    (hi.ad_totals, hi.AD_TOTALS_SQL),
    (hi.ad_trend, hi.AD_TREND_SQL),
    (hi.campaign_trend, hi.CAMPAIGN_TREND_SQL),
    (hi.dedup_metric_history, hi.DEDUP_METRIC_HISTORY_SQL),
    (hi.reconcile_campaign_ad_history, hi.RECONCILE_CAMPAIGN_AD_HISTORY_SQL),
    (hi.stream_run_summary, hi.STREAM_RUN_SUMMARY_SQL),
    (hi.cumulative_campaign_spend, hi.CUMULATIVE_CAMPAIGN_SPEND_SQL),
    (hi.history_gap_report, hi.HISTORY_GAP_REPORT_SQL),
    (hi.day_over_day_ctr_change, hi.DAY_OVER_DAY_CTR_CHANGE_SQL),
    (hi.duplicate_batch_report, hi.DUPLICATE_BATCH_REPORT_SQL),
    (hi.downsample_metric_history, hi.DOWNSAMPLE_METRIC_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_totals_time_range_counts_earliest_copy(spark, sf_dir):
    con = duck(sf_dir)
    lo, hi_ = con.execute(
        "SELECT quantile_disc(\"timestamp\", 0.25), quantile_disc(\"timestamp\", 0.75) FROM campaign_metric_rows"
    ).fetchone()
    sql = hi.CAMPAIGN_TOTALS_SQL.replace(
        "FROM counted GROUP BY campaign_id",
        f"FROM counted WHERE \"timestamp\" >= TIMESTAMPTZ '{lo.isoformat()}' "
        f"AND \"timestamp\" < TIMESTAMPTZ '{hi_.isoformat()}' GROUP BY campaign_id",
    )
    got = hi.campaign_totals(spark, sf_dir, start=lo.isoformat(), end=hi_.isoformat())
    assert_same_rows(got, con, sql)


def test_dedup_is_idempotent(spark, odd_dir):
    from adlens.operators.history import counted_writes

    once = hi.dedup_metric_history(spark, odd_dir)
    twice = counted_writes(once, "campaign")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_range_bounds_are_utc_whatever_the_session_zone(spark, sf_dir):
    from datetime import datetime, timezone

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        text = sorted(map(tuple, hi.campaign_totals(spark, sf_dir, start="2026-03-13 09:40", end="2026-03-13 11:00").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    aware = sorted(map(tuple, hi.campaign_totals(
        spark, sf_dir, start=datetime(2026, 3, 13, 9, 40, tzinfo=timezone.utc),
        end="2026-03-13T12:00:00+01:00").collect()), key=str)
    assert text == aware and text
