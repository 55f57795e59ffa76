import math

import pytest

from adlens.plans import ctr_stats as cs
from adlens.plans.event_sql import WITH_EVENTS
from tests.conftest import assert_same_rows, duck

PER_AD = WITH_EVENTS + """
SELECT campaign_id, ad_id, count(*) FILTER (WHERE event_type = 'click') AS k,
       count(*) FILTER (WHERE event_type IN ('click', 'impression')) AS n
FROM events WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_wilson_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(cs.ctr_confidence_intervals(spark, base), duck(base), cs.CTR_CONFIDENCE_INTERVALS_SQL)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_ab_compare_against_direct_formula(spark, request, which):
    base = request.getfixturevalue(which)
    ads = duck(base).execute(PER_AD).fetchall()
    totals = {}
    for c, _, k, n in ads:
        tk, tn = totals.get(c, (0, 0))
        totals[c] = (tk + k, tn + n)
    want = {}
    for c, a, k1, n1 in ads:
        k2, n2 = totals[c][0] - k1, totals[c][1] - n1
        if n1 > 0 and n2 > 0:
            pooled = (k1 + k2) / (n1 + n2)
            root = math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
            z = None if root == 0 else (k1 / n1 - k2 / n2) / root
            p = None if z is None else math.erfc(abs(z) / math.sqrt(2))
            want[(c, a)] = (k1, n1, k2, n2, z, p)
    got = {(r.campaign_id, r.ad_id): tuple(r)[2:] for r in cs.ab_compare_ads(spark, base).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g[:4] == w[:4]
        for a, b in zip(g[4:], w[4:]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1, abs(b))


def _loglik(pairs, a, b):
    return sum(
        math.lgamma(k + a) + math.lgamma(n - k + b) - math.lgamma(n + a + b)
        - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b)
        for k, n in pairs
    )


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_smoothed_prior_is_the_likelihood_maximum(spark, request, which):
    base = request.getfixturevalue(which)
    pairs = [(k, n) for _, _, k, n in duck(base).execute(PER_AD).fetchall() if n > 0]
    rows = cs.smoothed_ad_ctr(spark, base).collect()
    assert len(rows) == len(pairs)
    a, b = rows[0].prior_alpha, rows[0].prior_beta
    assert a > 0 and b > 0
    best = _loglik(pairs, a, b)
    for da in (0.98, 1.02):
        for db in (0.98, 1.0, 1.02):
            assert _loglik(pairs, a * da, b * db) <= best + 1e-7
    for r in rows:
        assert abs(r.smoothed_ctr - 100 * (r.clicks + a) / (r.interactions + a + b)) < 1e-9
        assert abs(r.raw_ctr - 100 * r.clicks / r.interactions) < 1e-9


def test_sampled_ctr_close_for_large_campaigns(spark, data_root):
    base = f"{data_root}/sf0.1"
    exact = {
        r[0]: r[1:]
        for r in duck(base).execute(WITH_EVENTS + """
            SELECT campaign_id, count(*) FILTER (WHERE event_type = 'click'),
                   count(*) FILTER (WHERE event_type IN ('click', 'impression')) FROM events GROUP BY 1
        """).fetchall()
    }
    got = {r.campaign_id: r for r in cs.sampled_campaign_ctr(spark, base).collect()}
    big = [c for c, (k, n) in exact.items() if n >= 10000]
    assert big
    for c in big:
        k, n = exact[c]
        assert abs(got[c].est_interactions - n) <= 0.1 * n
        assert abs(got[c].est_ctr - 100 * k / n) <= 5
