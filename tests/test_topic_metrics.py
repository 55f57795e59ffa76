import pytest

from adlens.plans import topic_metrics as tm
from tests.conftest import assert_same_rows, duck

CASES = [
    (tm.campaign_metrics, tm.CAMPAIGN_METRICS_SQL),
    (tm.ad_metrics, tm.AD_METRICS_SQL),
    (tm.campaign_metrics_dedup, tm.CAMPAIGN_METRICS_DEDUP_SQL),
    (tm.ad_metrics_dedup, tm.AD_METRICS_DEDUP_SQL),
    (tm.metrics_rollup, tm.METRICS_ROLLUP_SQL),
    (tm.ad_share_of_campaign, tm.AD_SHARE_OF_CAMPAIGN_SQL),
    (tm.top_ads_by_ctr, tm.TOP_ADS_BY_CTR_SQL),
    (tm.campaign_spend_rank, tm.CAMPAIGN_SPEND_RANK_SQL),
    (tm.decode_topic_records, tm.DECODE_TOPIC_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_competition_rank_across_many_ranges(spark):
    import random

    from adlens.operators.metrics import competition_rank

    # Made-up spend values with many ties and a NULL, ranked over five ranges.
    rnd = random.Random(3)
    values = [round(rnd.choice([0.0, 1.5, 2.25, 7.0, 10.0, rnd.uniform(0, 50)]), 2) for _ in range(400)] + [None]
    df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(values)], "campaign_id string, cost double")
    got = {r.campaign_id: r.spend_rank for r in competition_rank(df, "cost", "spend_rank", ranges=5).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = 1 + (sum(1 for w in present if w > v) if v is not None else len(present))
        assert got[f"c{i}"] == expected


def test_top_k_per_group_with_a_huge_group(spark):
    import random

    from pyspark.sql import functions as F

    from adlens.operators.metrics import top_k_per_group

    # Made-up ads: one campaign with 2000 ads (many tied CTRs), one with two.
    rnd = random.Random(5)
    rows = [("big", f"ad_{i:04d}", float(rnd.randint(0, 20)), rnd.randint(10, 15)) for i in range(2000)]
    rows += [("small", "ad_a", 50.0, 10), ("small", "ad_b", 50.0, 12)]
    df = spark.createDataFrame(rows, "campaign_id string, ad_id string, ctr double, n long")
    order = [F.desc("ctr"), F.desc("n"), F.asc("ad_id")]
    got = sorted((r.campaign_id, r.rank, r.ad_id) for r in top_k_per_group(df, "campaign_id", order, 3, "ad_id", buckets=7).collect())
    want = []
    for camp in ("big", "small"):
        ranked = sorted((r for r in rows if r[0] == camp), key=lambda r: (-r[2], -r[3], r[1]))[:3]
        want += [(camp, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)
