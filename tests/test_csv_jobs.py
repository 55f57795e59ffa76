import json

import pytest
from pyspark.sql import functions as F

from adlens.sources import csv_files
from adlens.plans import csv_jobs as cj
from tests.conftest import assert_same_rows, duck

CASES = [
    (cj.batch_metrics_from_csv, cj.BATCH_METRICS_FROM_CSV_SQL),
    (cj.load_event_csv, cj.LOAD_EVENT_CSV_SQL),
    (cj.price_events, cj.PRICE_EVENTS_SQL),
    (cj.export_events_csv, cj.EXPORT_EVENTS_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_publish_round_trip(spark, request, which):
    """Decoding each published value gives back its CSV row, apart from cost formatting."""
    import time
    from decimal import Decimal

    base = request.getfixturevalue(which)
    started = time.time()
    records = cj.publish_events_to_topic(spark, base)
    rows = duck(base).execute("SELECT * FROM ad_event_csv").fetchall()
    got = records.select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v")).collect()
    assert len(got) == len(rows)
    decoded = []
    for r in got:
        msg = json.loads(r.v)
        assert list(msg) == ["event_id", "timestamp", "event_type", "user_id", "ad_id", "campaign_id", "cost_per_click"]
        assert r.k == msg["campaign_id"]
        assert msg["timestamp"] >= started - 1
        decoded.append(msg)

    def norm_cost(text):
        try:
            return Decimal(text.strip())
        except Exception:
            return None

    want = sorted(
        ((e, t, u, a, c, None if norm_cost(p or "") is None else float(norm_cost(p)))
         for e, t, u, a, c, p in rows),
        key=repr,
    )
    have = sorted(
        ((m["event_id"], m["event_type"], m["user_id"], m["ad_id"], m["campaign_id"],
         None if m["cost_per_click"] is None else float(m["cost_per_click"]))
        for m in decoded),
        key=repr,
    )
    assert have == want


def test_csv_files_may_order_their_columns_differently(spark, tmp_path):
    # Made-up rows; the second file repeats its header line as data.
    (tmp_path / "a.csv").write_text("event_id,event_type,user_id,ad_id,campaign_id,cost_per_click\ne1,click,u1,ad1,c1,1.5\n")
    header = "campaign_id,cost_per_click,event_type,event_id,ad_id,user_id\n"
    (tmp_path / "b.csv").write_text(header + "c2,,impression,e2,ad2,u2\n" + header)
    rows = sorted(tuple(r) for r in csv_files.read_events_csv(spark, str(tmp_path)).collect())
    assert rows == [("e1", "click", "u1", "ad1", "c1", "1.5"), ("e2", "impression", "u2", "ad2", "c2", None),
                    ("event_id", "event_type", "user_id", "ad_id", "campaign_id", "cost_per_click")]
