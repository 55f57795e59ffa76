"""Billing jobs: budget pacing and monthly invoices."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import billing
from adlens.plans.event_sql import WITH_EVENTS
from adlens.plans.topic_metrics import topic_events
from adlens.sources import tables


def campaign_budget_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily click spend of each campaign against its daily budget, with spend and budget to date."""
    return billing.budget_pacing(topic_events(spark, base_dir), tables.read_table(spark, base_dir, "campaign_budgets"))


CAMPAIGN_BUDGET_PACING_SQL = WITH_EVENTS + """
, days AS (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM ad_event_records)
, spend AS (
  SELECT e.campaign_id, CAST(timezone('UTC', r."timestamp") AS DATE) AS day, sum(e.cost_per_click) AS s
  FROM events e JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM ad_event_records) r
    ON e."partition" = r."partition" AND e."offset" = r."offset"
  WHERE e.event_type = 'click' AND e.campaign_id IS NOT NULL GROUP BY 1, 2
), campaigns AS (SELECT campaign_id FROM campaign_budgets UNION SELECT campaign_id FROM spend)
, daily AS (
  SELECT c.campaign_id, d.day, b.daily_budget, coalesce(s.s, 0) AS daily_spend,
         sum(coalesce(s.s, 0)) OVER w AS spent, b.daily_budget * count(*) OVER w AS due
  FROM campaigns c CROSS JOIN days d
  LEFT JOIN spend s ON s.campaign_id = c.campaign_id AND s.day = d.day
  LEFT JOIN campaign_budgets b ON b.campaign_id = c.campaign_id
  WINDOW w AS (PARTITION BY c.campaign_id ORDER BY d.day)
)
SELECT campaign_id, day, daily_budget, daily_spend, spent, due,
       CAST(spent AS DOUBLE) / nullif(CAST(due AS DOUBLE), 0), daily_spend > daily_budget
FROM daily
"""


def campaign_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly invoice lines: every distinct click once, at its ad's catalog price.

    Writes the lines, and the clicks that no catalog ad explains, to two tables
    below the shared work folder, and returns the lines.
    """
    out = tables.new_work_dir(spark, "campaign_invoices")
    catalog = tables.read_table(spark, base_dir, tables.AD_CATALOG)
    billing.distinct_clicks(topic_events(spark, base_dir)).write.parquet(f"{out}/clicks")
    clicks = spark.read.parquet(f"{out}/clicks")
    billing.invoice_lines(clicks, catalog).write.parquet(f"{out}/invoice_lines")
    clicks.join(catalog, ["campaign_id", "ad_id"], "left_anti").write.parquet(f"{out}/unexplained_clicks")
    return spark.read.parquet(f"{out}/invoice_lines")


CAMPAIGN_INVOICES_SQL = WITH_EVENTS + """
, placed AS (
  SELECT DISTINCT r."timestamp" AS ts, e."partition" AS p, e."offset" AS o, e.event_id, e.event_type, e.campaign_id, e.ad_id
  FROM events e JOIN ad_event_records r ON e."partition" = r."partition" AND e."offset" = r."offset"
), counted AS (
  SELECT * FROM placed
  QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY ts, p, o) = 1
)
SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE), e.campaign_id, e.ad_id, count(*), cpc, cpc * count(*)
FROM counted e JOIN ad_catalog c ON e.campaign_id = c.campaign_id AND e.ad_id = c.ad_id
WHERE event_type = 'click' GROUP BY 1, 2, 3, cpc
"""
