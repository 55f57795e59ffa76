"""Decoding and metric rules on hand-written messages (made up for the test)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.operators import decode, metrics

# Ten message values made up for the test: a quoted number, a duplicate, a
# click without cost, an impression with a cost, a junk cost, a differently
# cased type and a truncated message.
MESSAGES = [
    '{"event_id":"e1","timestamp":1704067200.49,"event_type":"click","ad_id":"ad_camp_1_1","campaign_id":"camp_1","cost_per_click":0.5}',
    '{"event_id":"e2","timestamp":1704067200.5,"event_type":"impression","ad_id":"ad_camp_1_1","campaign_id":"camp_1","cost_per_click":null}',
    '{"event_id":"e3","timestamp":"soon","event_type":"impression","ad_id":"ad_camp_1_1","campaign_id":"camp_1","extra":1}',
    '{"event_id":"e4","event_type":"click","ad_id":"ad_camp_1_2","campaign_id":"camp_1","cost_per_click":"1.25"}',
    '{"event_id":"e4","event_type":"click","ad_id":"ad_camp_1_2","campaign_id":"camp_1","cost_per_click":"1.25"}',
    '{"event_id":"e5","event_type":"click","ad_id":"ad_camp_2_1","campaign_id":"camp_2","cost_per_click":null}',
    '{"event_id":"e6","event_type":"impression","ad_id":"ad_camp_3_1","campaign_id":"camp_3","cost_per_click":9.99}',
    '{"event_id":"e7","event_type":"click","ad_id":"ad_camp_3_1","campaign_id":"camp_3","cost_per_click":"abc"}',
    '{"event_id":"e8","event_type":"Click","ad_id":"ad_camp_4_1","campaign_id":"camp_4","cost_per_click":1.0}',
    "{oops",
]


@pytest.fixture()
def records(spark):
    rows = [(None, m.encode(), "t", 0, i, datetime(2024, 1, 1), 0) for i, m in enumerate(MESSAGES)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def test_campaign_metrics_follow_the_rules(records):
    got = {r.campaign_id: tuple(r)[1:] for r in metrics.campaign_metrics(decode.events_from_records(records)).collect()}
    assert got == {
        "camp_1": (3, 2, 3.0, 5, 60.0),
        "camp_2": (1, 0, None, 1, 100.0),
        "camp_3": (1, 1, 0.0, 2, 50.0),
        "camp_4": (0, 0, 0.0, 0, None),
        None: (0, 0, 0.0, 0, None),
    }


def test_ad_metrics_follow_the_rules(records):
    got = {(r.campaign_id, r.ad_id): tuple(r)[2:] for r in metrics.ad_metrics(decode.events_from_records(records)).collect()}
    assert got[("camp_1", "ad_camp_1_1")] == (1, 2, 0.5, 3, 33.33)
    assert got[("camp_1", "ad_camp_1_2")] == (2, 0, 2.5, 2, 100.0)


def test_event_times_round_half_up(records):
    times = {r.event_id: r.event_time for r in decode.decode_records(records).collect()}
    assert times["e1"].replace(tzinfo=None) == datetime(2024, 1, 1, 0, 0, 0)
    assert times["e2"].replace(tzinfo=None) == datetime(2024, 1, 1, 0, 0, 1)
    assert times["e3"] is None


def test_ctr_ties_round_half_up(spark):
    df = spark.createDataFrame([(23, 160), (37, 4000), (1, 3), (2, 3), (0, 0)], "c long, n long")
    got = [r.ctr for r in df.select(M.ctr_percent("c", "n").alias("ctr")).collect()]
    assert got == [14.38, 0.93, 33.33, 66.67, None]


def test_numbers_and_junk_in_timestamps(spark):
    from adlens.functions.parsing import epoch_seconds

    texts = ["1.5e9", " 12 ", "NaN", "Infinity", "", "soon", "np.float64(1.0)", "1e300", "-5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(epoch_seconds("t").alias("s")).collect()]
    assert got == [1.5e9, 12.0, None, None, None, None, None, None, -5.0, None]


def test_decoded_key_and_text_fields(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    rows = [
        (b"", b'{"event_id": 12, "user_id": "u \\"q\\"", "campaign_id": " camp_1"}', "t", 0, 0, datetime(2024, 1, 1), 0),
        (b"camp_1", b'[1, 2]', "t", 0, 1, datetime(2024, 1, 1), 0),
    ]
    got = decode.decode_records(spark.createDataFrame(rows, schema)).orderBy("offset").collect()
    assert (got[0].key, got[0].event_id, got[0].user_id, got[0].campaign_id) == (None, "12", 'u "q"', " camp_1")
    assert (got[1].key, got[1].event_id, got[1].campaign_id) == ("camp_1", None, None)


def test_ad_rows_sum_to_campaign_rows(spark, sf_dir):
    from adlens.plans.topic_metrics import topic_events

    events = topic_events(spark, sf_dir)
    ads = metrics.ad_metrics(events).groupBy("campaign_id").agg(
        F.sum("ad_clicks").alias("c"), F.sum("ad_impressions").alias("i")
    )
    camps = metrics.campaign_metrics(events).select("campaign_id", F.col("campaign_clicks").alias("c"),
                                                    F.col("campaign_impressions").alias("i"))
    assert sorted(map(tuple, ads.collect()), key=str) == sorted(map(tuple, camps.collect()), key=str)


def test_dedup_with_a_hot_copy_group_and_null_ids(spark):
    """Made-up records: one id re-sent 3000 times, plus NULL-id records stored twice."""
    from adlens.operators.dedup import first_copy_per_event

    rows = [("hot", p, o, "click") for p in range(4) for o in range(750)]
    rows += [("e1", 0, 9000, "impression"), ("e1", 1, 5, "impression")]
    rows += [(None, 2, 77, "click"), (None, 2, 77, "click"), (None, 3, 78, "impression")]
    df = spark.createDataFrame(rows, "event_id string, partition int, offset long, event_type string").repartition(4)
    out = first_copy_per_event(df)
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([("hot", 0, 0, "click"), ("e1", 0, 9000, "impression"),
                          (None, 2, 77, "click"), (None, 2, 77, "click"), (None, 3, 78, "impression")], key=repr)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_utc_instant_reads_common_forms(spark):
    from datetime import date, datetime, timedelta, timezone

    from adlens.functions.timebuckets import utc_instant

    forms = [
        "2026-03-01", "2026-03-01 00:00", "2026-03-01T00:00:00Z", "2026-03-01T01:00:00+01:00",
        date(2026, 3, 1), datetime(2026, 3, 1), datetime(2026, 2, 28, 19, tzinfo=timezone(timedelta(hours=-5))),
    ]
    got = spark.range(1).select(*[F.unix_micros(utc_instant(v)).alias(f"c{i}") for i, v in enumerate(forms)]).first()
    expected = int(datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert set(got) == {expected}


def test_json_objects_stand_alone(spark):
    from adlens.functions.parsing import is_json_object

    # Made-up values: whole objects, then damaged or other ones.
    values = [b'{"a": 1}', b' {} ', b'{"a": 1} x', b'{"a": "\xff"}', b'[1]', b'1', b'{"a": 1', b'', None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    got = df.select("i", is_json_object(F.col("v").cast("string")).alias("ok")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, True] + [False] * 7


def test_ad_id_with_a_line_break_is_invalid(spark):
    from adlens.operators.quality import catalog_validation

    rows = [("ad_c_1", "c", 1.0, 0.5), ("ad_c_2\n", "c", 1.0, 0.5)]
    df = spark.createDataFrame(rows, "ad_id string, campaign_id string, cpc double, ctr double")
    assert [tuple(r) for r in catalog_validation(df).collect()] == [("ad_c_2\n", "c", "ad_id")]


def test_hours_exactly_on_the_threshold_are_no_anomaly(spark):
    from adlens.operators.timing import hourly_click_anomalies

    # One click in ten hours lies exactly three deviations above the mean.
    rows = [("c", f"2026-03-01 {h:02d}:00:00", "click" if h == 3 else "view") for h in range(10)]
    df = spark.createDataFrame(rows, "campaign_id string, t string, event_type string").withColumn("event_time", F.to_timestamp("t"))
    assert hourly_click_anomalies(df).count() == 0
