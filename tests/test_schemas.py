"""Stored tables and job outputs keep the declared schemas (names and types)."""

import pytest

from adlens import schemas
from adlens.operators import decode
from adlens.plans import history
from adlens.sources import tables


def _types(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize(
    "name,declared",
    [
        (tables.TOPIC_RECORDS, schemas.TOPIC_RECORD),
        (tables.AD_CATALOG, schemas.AD_CATALOG),
        (tables.EVENT_CSV, schemas.EVENT_CSV),
        (tables.CAMPAIGN_HISTORY, schemas.CAMPAIGN_METRIC_ROW),
        (tables.AD_HISTORY, schemas.AD_METRIC_ROW),
    ],
)
def test_stored_tables_match_declared_schemas(spark, sf_dir, name, declared):
    assert _types(tables.read_table(spark, sf_dir, name).schema) == _types(declared)


def test_decoded_events_match_event_schema(spark, sf_dir):
    events = decode.events_from_records(tables.read_table(spark, sf_dir, tables.TOPIC_RECORDS))
    assert _types(events.schema) == _types(schemas.EVENT)


def test_dedup_history_keeps_its_input_schema(spark, sf_dir):
    out = history.dedup_metric_history(spark, sf_dir)
    assert _types(out.schema) == _types(schemas.CAMPAIGN_METRIC_ROW)
