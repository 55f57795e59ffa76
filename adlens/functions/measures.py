"""The five ad measures: clicks, impressions, cost, interactions and CTR.

Counts are exact integers.  Costs are summed as decimals and rounded half-up
to cents only at the end, so totals do not drift as they do in floating
point.  The click-through rate is 100 * clicks / interactions rounded half-up
to two decimals, computed in integer arithmetic so that ties round the same
way on every engine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK = "click"
IMPRESSION = "impression"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_click(event_type="event_type") -> Column:
    """True for the exact text 'click' (case and white space matter)."""
    return _col(event_type) == F.lit(CLICK)


def is_impression(event_type="event_type") -> Column:
    """True for the exact text 'impression'."""
    return _col(event_type) == F.lit(IMPRESSION)


def click_count(event_type="event_type") -> Column:
    """Aggregate: number of click rows; never NULL."""
    return F.count_if(is_click(event_type))


def impression_count(event_type="event_type") -> Column:
    """Aggregate: number of impression rows; never NULL."""
    return F.count_if(is_impression(event_type))


def click_cost_sum(event_type="event_type", cost="cost_per_click") -> Column:
    """Aggregate: unrounded decimal sum of click costs.

    Other rows add 0, so the sum is NULL only when every row of the group is
    a click without a cost.
    """
    return F.sum(F.when(is_click(event_type), _col(cost)).otherwise(F.lit(0)))


def click_cost_sum_or_zero(event_type="event_type", cost="cost_per_click") -> Column:
    """Aggregate: decimal sum of known click costs, 0 when there are none."""
    return F.coalesce(F.sum(F.when(is_click(event_type), _col(cost))), F.lit(0))


def round_money(amount) -> Column:
    """Round a decimal amount half-up to cents and return it as a double."""
    return F.round(_col(amount), 2).cast("double")


def interactions(clicks, impressions) -> Column:
    """Clicks plus impressions (other event types are not interactions)."""
    return _col(clicks) + _col(impressions)


def ctr_percent(clicks: str, interactions: str) -> Column:
    """100 * clicks / interactions, rounded half-up to 2 decimals; NULL at 0.

    ``(20000 * c + n) div (2 * n)`` is round-half-up of ``10000 * c / n``
    in exact integer arithmetic.
    """
    return F.expr(
        f"CAST((20000 * `{clicks}` + `{interactions}`) div nullif(2 * `{interactions}`, 0)"
        f" AS DOUBLE) / 100"
    )


def ratio(numerator, denominator) -> Column:
    """Unrounded numerator / denominator as a double; NULL when the denominator is 0."""
    return _col(numerator).cast("double") / F.nullif(_col(denominator), F.lit(0)).cast("double")
