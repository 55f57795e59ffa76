"""DuckDB views of decoded topic records, shared by the DuckDB statements of the jobs.

``WITH_EVENTS`` opens a WITH clause defining ``events``: one row per record
of ``ad_event_records`` with partition, offset, topic, arrival_time, key,
value, key_text, the message fields as text, event_time (whole seconds),
event_time_us and cost_per_click, decoded the same way as
``adlens.operators.decode.parse_records``.
"""

WITH_EVENTS = r"""
WITH raw_records AS (
  SELECT "partition", "offset", topic, "timestamp" AS arrival_time, key, value,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM ad_event_records
), fields AS (
  SELECT "partition", "offset", topic, arrival_time, key, value, j IS NOT NULL AS is_object,
         nullif(decode(key), '') AS key_text,
         j->>'event_id' AS event_id, j->>'event_type' AS event_type,
         j->>'user_id' AS user_id, j->>'ad_id' AS ad_id, j->>'campaign_id' AS campaign_id,
         j->>'timestamp' AS timestamp_text, j->>'cost_per_click' AS cost_text
  FROM raw_records
), numbers AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_text,
                     '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(timestamp_text AS DOUBLE) END AS secs_any,
         TRY_CAST(cost_text AS DECIMAL(18,6)) AS cost_per_click
  FROM fields
), events AS (
  SELECT * EXCLUDE (secs_any, secs),
         to_timestamp(round(secs)) AS event_time,
         make_timestamp(CAST(round(secs * 1000000) AS BIGINT))::TIMESTAMPTZ AS event_time_us
  FROM (SELECT *, CASE WHEN secs_any BETWEEN -62135596800 AND 253402300799 THEN secs_any END AS secs
        FROM numbers)
)"""

# Exact 100 * c / n rounded half-up to two decimals, NULL at n = 0.
def ctr_sql(clicks: str, interactions: str) -> str:
    return f"CAST((20000 * ({clicks}) + ({interactions})) // nullif(2 * ({interactions}), 0) AS DOUBLE) / 100"


# Stored-measure expressions over a source with event_type and cost_per_click.
CLICKS_SQL = "count(*) FILTER (WHERE event_type = 'click')"
IMPRESSIONS_SQL = "count(*) FILTER (WHERE event_type = 'impression')"
COST_SUM_SQL = "sum(CASE WHEN event_type = 'click' THEN cost_per_click ELSE 0 END)"
