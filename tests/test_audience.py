import pytest

from adlens.plans import audience as au
from tests.conftest import assert_same_rows, duck
from adlens.plans.event_sql import WITH_EVENTS

CASES = [
    (au.user_click_counts, au.USER_CLICK_COUNTS_SQL),
    (au.distinct_users_per_campaign, au.DISTINCT_USERS_PER_CAMPAIGN_SQL),
    (au.reach_frequency, au.REACH_FREQUENCY_SQL),
    (au.suspicious_click_users, au.SUSPICIOUS_CLICK_USERS_SQL),
    (au.new_vs_returning_users, au.NEW_VS_RETURNING_USERS_SQL),
    (au.user_sessions, au.USER_SESSIONS_SQL),
    (au.ad_fatigue_curve, au.AD_FATIGUE_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_user_sessions_with_hot_user_and_ties(spark):
    """Sessions of one very active user, equal timestamps and a gap of exactly 30 minutes."""
    from pyspark.sql import functions as F

    from adlens.operators.audience import user_sessions

    base = 1_700_000_000
    times = [base + 60 * i for i in range(200)]  # one long session across many slices
    times += [times[-1] + 1800, times[-1] + 1800]  # exactly the gap: a new session, twice
    times += [times[-1] + 1799]  # just under the gap: same session
    rows = [("hot", t, "click" if i % 3 else "impression", f"ad_{i % 4}") for i, t in enumerate(times)]
    rows += [("solo", base, "click", None), (None, base, "click", "ad_1")]
    df = spark.createDataFrame(rows, "user_id string, t long, event_type string, ad_id string")
    df = df.withColumn("event_time", F.timestamp_seconds("t"))
    got = sorted(
        (r.user_id, r.events, r.clicks, r.ads, int(r.session_start.timestamp()))
        for r in user_sessions(df).collect()
    )
    assert got == [
        ("hot", 3, 2, 3, times[200]),
        ("hot", 200, sum(1 for i in range(200) if i % 3), 4, base),
        ("solo", 1, 1, 0, base),
    ]


def _exact(sql_tail, base):
    return {r[0]: r[1:] for r in duck(base).execute(WITH_EVENTS + sql_tail).fetchall()}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_distinct_users_within_ten_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = _exact(
        """SELECT campaign_id, count(*), count(DISTINCT user_id) FROM events
           WHERE event_type IN ('click','impression') AND user_id IS NOT NULL GROUP BY 1""",
        base,
    )
    got = {r.campaign_id: (r.records, r.approx_users) for r in au.approx_distinct_users_per_campaign(spark, base).collect()}
    assert set(got) == set(exact)
    for k, (records, users) in exact.items():
        assert got[k][0] == records
        assert abs(got[k][1] - users) <= 0.1 * users


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_daily_reach_within_ten_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = _exact(
        """SELECT CAST(timezone('UTC', event_time) AS DATE), count(*), count(DISTINCT user_id) FROM events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1""",
        base,
    )
    got = {r.day: (r.records, r.approx_users) for r in au.approx_daily_reach(spark, base).collect()}
    assert set(got) == set(exact)
    for k, (records, users) in exact.items():
        assert got[k][0] == records
        assert abs(got[k][1] - users) <= 0.1 * users


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_heavy_hitters_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    exact = _exact(
        """SELECT user_id, count(*) FROM events WHERE event_type = 'click' AND user_id IS NOT NULL
           GROUP BY 1""",
        base,
    )
    total = sum(v[0] for v in exact.values())
    rows = au.heavy_hitter_users(spark, base).collect()
    got = {r.user_id: r.approx_clicks for r in rows}
    assert all(r.total_clicks == total for r in rows)
    for user, (c,) in exact.items():
        if c >= 0.001 * total:
            assert user in got
        if c < 0.0005 * total:
            assert user not in got
        if user in got:
            assert abs(got[user] - c) <= 0.0005 * total


def test_heavy_hitters_summary_is_bounded_under_many_users(spark):
    """With more distinct users per task than counters, estimates stay within the bound."""
    from pyspark.sql import functions as F

    from adlens.operators.audience import heavy_hitter_users

    heavy = spark.range(3000).select(F.lit("heavy").alias("user_id"))
    light = spark.range(60000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"))
    clicks = heavy.unionByName(light).repartition(3).withColumn("event_type", F.lit("click"))
    rows = heavy_hitter_users(clicks, support=0.01, error=0.005).collect()
    total = 63000
    assert [r.user_id for r in rows] == ["heavy"]
    assert abs(rows[0].approx_clicks - 3000) <= 0.005 * total
    assert rows[0].total_clicks == total


def test_fatigue_curve_for_a_hot_pair_matches_brute_force(spark):
    """Made-up exposures: one user sees one ad 500 times across many minutes, with equal stamps."""
    from collections import Counter

    from pyspark.sql import functions as F

    from adlens.operators.audience import ad_fatigue_curve

    base = 1_700_000_000_000_000
    rows = []
    for i in range(500):
        t = base + (i // 3) * 20_000_000  # three events share each stamp, 20 s apart
        rows.append(("camp_1", "ad_1", "u_hot", t, 0, i, "click" if i % 4 == 0 else "impression"))
    rows += [("camp_1", "ad_1", "u_2", base, 1, 0, "click"), ("camp_1", "ad_2", "u_hot", base, 1, 1, "view")]
    df = spark.createDataFrame(
        rows, "campaign_id string, ad_id string, user_id string, us long, partition int, offset long, event_type string"
    ).withColumn("event_time_us", F.timestamp_micros("us")).withColumn("event_time", F.col("event_time_us"))
    got = {(r.ad_id, r.exposure): (r.interactions, r.clicks) for r in ad_fatigue_curve(df).collect()}
    want = Counter()
    clicks = Counter()
    for n, r in enumerate(sorted((r for r in rows if r[2] == "u_hot" and r[1] == "ad_1"), key=lambda r: (r[3], r[4], r[5])), 1):
        b = "10+" if n >= 10 else str(n)
        want[("ad_1", b)] += 1
        clicks[("ad_1", b)] += r[6] == "click"
    want[("ad_1", "1")] += 1
    clicks[("ad_1", "1")] += 1
    assert got == {k: (v, clicks[k]) for k, v in want.items()}
