"""Which stored metric rows count, on rows worked out by hand."""

from datetime import datetime, timezone

import pytest

from adlens import schemas
from adlens.operators import history


def _at(hour, second=0):
    return datetime(2026, 3, 5, hour, 0, second, tzinfo=timezone.utc)


# (campaign, clicks, impressions, cost, interactions, ctr, stamp, pipeline, batch)
REPLAYED = [("c", 1, 3, 0.5, 4, 25.0, _at(9), "p", 1), ("c", 1, 3, 0.5, 4, 25.0, _at(9, 20), "p", 1)]
NO_BATCH = [("c", 2, 2, 0.25, 4, 50.0, _at(10), "p", None)] * 3
NO_PIPELINE = [("c", 0, 5, 0.0, 5, 0.0, _at(10), None, 1)] * 2
NO_CAMPAIGN = [(None, 4, 0, None, 4, 100.0, _at(11), "p", 2), (None, 3, 0, 9.0, 3, 100.0, _at(11, 5), "p", 2)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(REPLAYED + NO_BATCH + NO_PIPELINE + NO_CAMPAIGN, schemas.CAMPAIGN_METRIC_ROW)


def test_only_copies_of_a_tracked_write_collapse(rows):
    kept = sorted(map(str, map(tuple, history.counted_writes(rows).collect())))
    local = [tuple(r) for r in rows.collect()]
    assert kept == sorted(map(str, local[:1] + local[2:8]))


def test_totals_and_trend_count_every_row_without_a_batch_id(rows):
    total = {r.campaign_id: tuple(r)[1:] for r in history.totals(rows).collect()}
    assert total == {"c": (7, 19, 26, 1.25, 26.92), None: (4, 0, 4, None, 100.0)}
    trend = {(r.bucket_start.hour, r.campaign_id): (r.clicks, r.interactions, r.cost) for r in history.trend(rows).collect()}
    assert trend == {(9, "c"): (1, 4, 0.5), (10, "c"): (6, 22, 0.75), (11, None): (4, 4, None)}


@pytest.mark.parametrize("single,hourly,grain,periods", [(1, 1, "batch", 7), (0, 1, "hour", 3), (0, 0, "day", 2)])
def test_thinned_history_keeps_totals(rows, single, hourly, grain, periods):
    thin = history.thinned(rows, "campaign", single, hourly).collect()
    assert {r.grain for r in thin} == {grain} and len(thin) == periods
    total = {r.campaign_id: (r.total_clicks, r.total_impressions, r.total_cost or 0) for r in history.totals(rows).collect()}
    for campaign, expected in total.items():
        mine = [r for r in thin if r.campaign_id == campaign]
        assert expected == (sum(r.clicks for r in mine), sum(r.impressions for r in mine), sum(r.cost or 0 for r in mine))


def test_thinned_history_by_age(spark):
    def row(day, hour, clicks):
        return ("c", clicks, 1, 0.1, clicks + 1, None, datetime(2026, 3, day, hour, 30, tzinfo=timezone.utc), None, None)

    rows = [row(20, 1, 1), row(19, 0, 2), row(18, 23, 3), row(18, 23, 4), row(7, 0, 5), row(6, 23, 6), row(6, 1, 7)]
    thin = history.thinned(spark.createDataFrame(rows, schemas.CAMPAIGN_METRIC_ROW))
    got = {(r.grain, r.period_start.day, r.period_start.hour, r.period_start.minute, r.clicks, r.cost, r.ctr) for r in thin.collect()}
    assert got == {("batch", 20, 1, 30, 1, 0.1, 50.0), ("batch", 19, 0, 30, 2, 0.1, 66.67), ("hour", 18, 23, 0, 7, 0.2, 77.78),
                   ("hour", 7, 0, 0, 5, 0.1, 83.33), ("day", 6, 0, 0, 13, 0.2, 86.67)}
    assert history.thinned(spark.createDataFrame([], schemas.CAMPAIGN_METRIC_ROW)).count() == 0
