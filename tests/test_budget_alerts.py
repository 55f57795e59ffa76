"""Budget alerts are the same however the records are cut into batches."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from adlens import schemas
from adlens.streaming import alerts

START = datetime(2026, 3, 4, 22, tzinfo=timezone.utc)


def _record(offset, campaign, cost, kind="click", hours=0.0):
    value = json.dumps({"event_id": str(offset), "event_type": kind, "campaign_id": campaign, "cost_per_click": cost})
    return None, value.encode(), "t", 0, offset, START + timedelta(hours=hours), 0


# Budgets: a 2.00, b 1.50, c none, d not listed. The day changes after two hours.
RECORDS = [
    _record(0, "a", 1.5), _record(1, "b", 1.5), _record(2, "a", 0.25), _record(3, "a", 9.0, "impression"), _record(4, "c", 50.0),
    _record(5, "d", 50.0), _record(6, "a", "x"), _record(7, "a", 0.25), _record(8, "a", -1.0), _record(9, "b", 0.5), _record(10, "a", 1.0),
    _record(11, "a", 1.9, hours=3), _record(12, "b", 2.0, hours=3), _record(13, "b", 2.0, hours=3),
]
DUE = {("a", 4): (Decimal("2.0"), Decimal("3.0")), ("b", 4): (Decimal("1.5"), Decimal("2.0")), ("b", 5): (Decimal("1.5"), Decimal("4.0"))}


@pytest.fixture(scope="module")
def budgets(spark):
    return spark.createDataFrame([("a", Decimal("2.0")), ("b", Decimal("1.5")), ("c", None)], "campaign_id string, daily_budget decimal(18,6)")


@pytest.mark.parametrize("batches", [1, 4, len(RECORDS)])
@pytest.mark.parametrize("backwards", [False, True])
def test_alerts_do_not_depend_on_batches_or_order(spark, budgets, tmp_path, batches, backwards):
    rows = RECORDS[::-1] if backwards else RECORDS
    raised = alerts.BudgetAlerts(str(tmp_path / "alerts"), budgets)
    stream = spark.readStream.schema(schemas.TOPIC_RECORD).parquet(str(tmp_path / "in*"))
    for i in range(batches):  # the stream restarts before each one
        spark.createDataFrame(rows[i::batches], schemas.TOPIC_RECORD).coalesce(1).write.parquet(str(tmp_path / f"in{i}"))
        alerts.start_budget_alerts(stream, raised, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    found = {(r.campaign_id, r.day.day): r for r in raised.read(spark).collect()}
    assert found.keys() == DUE.keys() and raised.read(spark).count() == len(DUE)
    for key, (budget, whole) in DUE.items():
        assert found[key].daily_budget == budget and budget <= found[key].spend_at_alert <= whole


def test_alert_is_raised_by_the_batch_that_reaches_the_budget_and_once(spark, budgets, tmp_path):
    raised = alerts.BudgetAlerts(str(tmp_path / "alerts"), budgets)

    def batch(*spend):
        rows = [(c, START.date(), Decimal(s), START) for c, s in spend]
        return spark.createDataFrame(rows, "campaign_id string, day date, spend decimal(28,6), timestamp timestamp")

    raised(batch(("a", "1.99")), 0)
    assert raised.read(spark).count() == 0
    for _ in range(2):  # the second time is a replay
        raised(batch(("a", "2.5"), ("b", "1.0")), 1)
    raised(batch(("a", "4"), ("b", "1.5")), 2)
    assert {(r.campaign_id, float(r.spend_at_alert)) for r in raised.read(spark).collect()} == {("a", 2.5), ("b", 1.5)}
    assert raised.read(spark).count() == 2
