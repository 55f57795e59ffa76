"""Journey jobs against exact computations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from adlens.operators import change_points, rings
from adlens.plans import journeys
from adlens.plans.event_sql import WITH_EVENTS
from tests.conftest import duck

BOTH = pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])


@BOTH
def test_churn_matches_exact_sets(spark, request, which):
    base = request.getfixturevalue(which)
    seen = defaultdict(set)
    for campaign, week, user in duck(base).execute(
        "SELECT campaign_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE), user_id FROM ad_journey_events "
        "WHERE event_type IN ('click', 'impression') AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL"
    ).fetchall():
        seen[campaign, week].add(user)
    got = {(r.campaign_id, r.week): tuple(r)[2:] for r in journeys.campaign_audience_churn(spark, base).collect()}
    assert got.keys() == seen.keys() and got
    for (campaign, week), now in seen.items():  # audiences of this size are exact
        before = seen.get((campaign, week - timedelta(7)), set())
        assert got[campaign, week] == (len(now), len(now & before), len(now - before), len(before - now))


@BOTH
def test_delays_have_the_promised_ranks(spark, request, which):
    base = request.getfixturevalue(which)
    lags = defaultdict(list)
    for hour, lag in duck(base).execute(WITH_EVENTS + (
        " SELECT epoch_us(date_trunc('hour', arrival_time)), epoch_us(arrival_time) - epoch_us(event_time_us) FROM events WHERE event_time_us IS NOT NULL"
    )).fetchall():
        lags["hour", hour // 10**6].append(lag / 1e6)
        lags["day", hour // (86400 * 10**6) * 86400].append(lag / 1e6)
    rows = journeys.delivery_delay_history(spark, base).selectExpr("grain", "unix_seconds(period_start) s", "records", "lag_p50", "lag_p90", "lag_p99").collect()
    assert len(rows) == len(lags)
    for r in rows:
        values = np.sort(lags[r.grain, r.s])
        assert r.records == len(values)
        for share, lag in zip((0.5, 0.9, 0.99), r[3:]):
            lag = values[np.abs(values - lag).argmin()] if np.abs(values - lag).min() < 2e-6 else None
            low, high = np.searchsorted(values, lag, "left") + 1, np.searchsorted(values, lag, "right")
            assert max(low - share * r.records, share * r.records - high, 0) <= 0.02 * r.records + 1


def _fit(k, n):
    return sum(x * math.log(x / n) for x in (k, n - k) if x)


def test_cut_is_the_best_of_all():
    rng = random.Random(1)
    for _ in range(40):
        days = [(rng.randint(0, n), n) for n in (rng.randint(1, 60) for _ in range(7))]
        k, n = map(np.array, zip(*days))

        def worth(starts):
            return sum(_fit(k[a:b].sum(), n[a:b].sum()) - 2 for a, b in zip(starts, [*starts[1:], len(k)]))

        every = [[0, *c] for size in range(7) for c in combinations(range(1, 7), size)]
        assert worth(change_points.best_cut(k, n, 2)) == pytest.approx(max(map(worth, every)))


def test_planted_change_is_found(spark):
    rows = [("c", f"2026-03-{d:02} 0{h % 10}:00:00", "click" if h % 10 < (2 if d < 12 else 6) else "impression")
            for d in range(1, 21) for h in range(40)]
    events = spark.createDataFrame(rows, "campaign_id string, t string, event_type string").selectExpr("*", "timestamp(t) event_time")
    got = sorted(map(tuple, change_points.ctr_change_points(events).collect()))
    assert [(a.day, b.day, k, n, ctr) for _, a, b, k, n, ctr in got] == [(1, 11, 88, 440, 20.0), (12, 20, 216, 360, 60.0)]


@BOTH
def test_change_points_hold_each_event_once(spark, request, which):
    base = request.getfixturevalue(which)
    want = duck(base).execute(
        "SELECT campaign_id, count(*) FROM (SELECT DISTINCT ON (event_id) * FROM ad_journey_events) WHERE event_type IN ('click', 'impression') "
        "AND campaign_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1").fetchall()
    got = journeys.ctr_change_points(spark, base).groupBy("campaign_id").sum("interactions").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def brute_rings(pairs, least):
    pairs = set(pairs)
    while True:
        count = defaultdict(int)
        for u, a in pairs:
            count["user", u] += 1
            count["ad", a] += 1
        left = {(u, a) for u, a in pairs if count["user", u] >= least and count["ad", a] >= least}
        if left == pairs:
            break
        pairs = left
    ring = {node: node[1] if node[0] == "user" else "~" for node in count}
    for _ in count:
        for u, a in pairs:
            ring["user", u] = ring["ad", a] = min(ring["user", u], ring["ad", a])
    return sorted((ring[node], *node, n) for node, n in count.items())


def test_rings_match_brute_force(spark):
    rng = random.Random(7)
    pairs = [(f"u{rng.randint(0, 80)}", f"a{rng.randint(0, 60)}") for _ in range(260)]
    pairs += [(f"x{i}", f"b{j}") for i in range(6) for j in range(6) if i != j] + [(f"u{i}", "hot") for i in range(80)]
    rows = [(u, a, "click") for u, a in pairs] * 2 + [("u1", a, "impression") for _, a in pairs] + [(None, "a1", "click"), ("u1", None, "click")]
    events = spark.createDataFrame(rows, "user_id string, ad_id string, event_type string")
    for least in (3, 5, 40):
        assert sorted(map(tuple, rings.click_rings(events, least).collect())) == brute_rings(pairs, least)


@BOTH
def test_stored_events_rings(spark, request, which):
    base = request.getfixturevalue(which)
    pairs = duck(base).execute(
        "SELECT DISTINCT user_id, ad_id FROM ad_journey_events WHERE event_type = 'click' AND user_id IS NOT NULL AND ad_id IS NOT NULL").fetchall()
    assert sorted(map(tuple, journeys.click_rings(spark, base).collect())) == brute_rings(pairs, 7)
