"""Property tests of the measure arithmetic and of batch-independence."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions import measures as M


def _half_up(frac: Fraction) -> Decimal:
    return (Decimal(frac.numerator) / Decimal(frac.denominator)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) \
        if frac.denominator else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=40))
def test_ctr_is_exact_half_up(spark, pairs):
    rows = [(c, c + i) for c, i in pairs]
    df = spark.createDataFrame(rows, "c long, n long")
    got = [r.ctr for r in df.select(M.ctr_percent("c", "n").alias("ctr")).collect()]
    for (c, n), g in zip(rows, got):
        if n == 0:
            assert g is None
        else:
            want = (Fraction(100 * c, n) * 100 + Fraction(1, 2)).__floor__() / Fraction(100)
            assert g == float(want)


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 6), st.integers(0, 10**6))
def test_metrics_do_not_depend_on_split(spark, sf_dir, pieces, seed):
    """Summing unrounded per-ad partials of any split of the records gives the whole-table metrics."""
    from pyspark.sql import functions as F

    from adlens.operators import decode, metrics
    from adlens.sources import tables

    records = tables.read_table(spark, sf_dir, tables.TOPIC_RECORDS)
    whole = metrics.campaign_metrics(decode.events_from_records(records))
    part = F.pmod(F.xxhash64("offset", F.lit(seed)), F.lit(pieces))
    partials = None
    for k in range(pieces):
        p = metrics.ad_partials(decode.events_from_records(records.where(part == k)))
        partials = p if partials is None else partials.unionByName(p)
    merged = partials.groupBy("campaign_id", "ad_id").agg(
        F.sum("ad_clicks").alias("ad_clicks"),
        F.sum("ad_impressions").alias("ad_impressions"),
        F.sum("ad_cost_exact").alias("ad_cost_exact"),
    )
    rolled = metrics.campaign_from_ad_partials(merged)
    key = lambda r: (r[0] is None, r[0] or "")
    assert sorted(map(tuple, rolled.collect()), key=key) == sorted(map(tuple, whole.collect()), key=key)


_TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
