"""How to split a campaign's traffic among its ads, by their chances of having the best click-through rate."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.special import lgamma

#: Cells of the grid on which a campaign's rates are compared.
CELLS = 640
#: Standard deviations around the mean that hold all but a negligible part of a rate's distribution.
REACH = 8
#: Distinct click and impression counts of a campaign that one task adds up.
SLICE = 5_000


def grid(low: float, high: float, finest: float) -> np.ndarray:
    """Angles from ``low`` to ``high``, a quarter of ``finest`` apart at first and growing further apart.

    Every ad with a chance begins at ``low`` or below. So the farther from ``low``
    its rate can lie, the wider its distribution is, and the coarser the grid may be.
    """
    step, width = finest / 4, max(high - low, 1e-12)
    if step * CELLS >= width:
        return np.linspace(low, low + width, CELLS + 1)
    shortest, longest = 1e-9, 1.0
    for _ in range(60):
        growth = (shortest + longest) / 2
        enough = step * np.expm1(growth * CELLS) / growth > width
        shortest, longest = (shortest, growth) if enough else (growth, longest)
    return low + width * np.expm1(longest * np.arange(CELLS + 1)) / np.expm1(longest * CELLS)


def distributions(clicks: np.ndarray, impressions: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ad, the probability of every grid cell, and the log probability of lying below every grid point.

    A rate x has a Beta(1 + clicks, 1 + impressions) distribution. The grid is over
    the angle with ``sin(angle) ** 2 = x``, in which all rates with equally many events spread alike.
    """
    a, b = 1.0 + clicks[:, None], 1.0 + impressions[:, None]
    scale = np.log(2) + lgamma(a + b) - lgamma(a) - lgamma(b)

    def density(angle: np.ndarray) -> np.ndarray:
        sin, cos = (np.log(np.maximum(f(angle), 1e-150)) for f in (np.sin, np.cos))
        return np.exp(scale + (2 * a - 1) * sin + (2 * b - 1) * cos)

    edge, middle = density(at), density((at[1:] + at[:-1]) / 2)
    cells = (edge[:, :-1] + 4 * middle + edge[:, 1:]) / 6 * np.diff(at)
    above = np.hstack([np.cumsum(cells[:, ::-1], axis=1)[:, ::-1], np.zeros((len(cells), 1))])
    return cells, np.log(np.clip(1 - above, 1e-15, 1))


def _in_parts(rows: pd.DataFrame, size: int = 500) -> Iterator[pd.DataFrame]:
    return (rows.iloc[i : i + size] for i in range(0, len(rows), size))


def _sum_logs(rows: pd.DataFrame) -> pd.DataFrame:
    """The log probability that all of a campaign's rates in ``rows`` lie below each grid point."""
    at, total = grid(*rows[["low", "high", "finest"]].iloc[0]), np.zeros(CELLS + 1)
    for part in _in_parts(rows):
        total += part["ads"].to_numpy() @ distributions(part["clicks"].to_numpy(), part["impressions"].to_numpy(), at)[1]
    return pd.DataFrame({"campaign_id": rows["campaign_id"].iloc[:1], "logs": [total.tolist()]})


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The probability of being best for each row of counts, from its campaign's summed logs."""
    for batch in batches:
        for _, rows in batch.groupby("campaign_id", sort=False):
            at, logs = grid(*rows[["low", "high", "finest"]].iloc[0]), np.asarray(rows["logs"].iloc[0])
            for part in _in_parts(rows):
                cells, own = distributions(part["clicks"].to_numpy(), part["impressions"].to_numpy(), at)
                others = np.exp(logs - own)
                share = (cells * (others[:, 1:] + others[:, :-1]) / 2).sum(axis=1)
                yield part[["campaign_id", "clicks", "impressions"]].assign(share=np.clip(share, 0, 1))


def rotation_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog ad's clicks, impressions and probability of having its campaign's best click-through rate.

    Rates are taken as independent, each with a uniform prior. An ad's share is the
    integral of its density times the probability that all others lie below. The log
    probabilities are added up once per campaign, so no two ads are ever compared, and
    ads with equal counts are computed once. A campaign with very many different
    counts is added up in slices.
    """
    counted = events.where(M.is_click() | M.is_impression()).groupBy("campaign_id", "ad_id").agg(
        M.click_count().alias("clicks"), M.impression_count().alias("impressions"))
    none = F.lit(0).cast("long")
    ads = catalog.select("campaign_id", "ad_id").join(counted, ["campaign_id", "ad_id"], "left").select(
        "campaign_id", "ad_id", F.coalesce("clicks", none).alias("clicks"), F.coalesce("impressions", none).alias("impressions")).checkpoint()

    events_of_ad = F.col("clicks") + F.col("impressions")
    angle, spread = F.asin(F.sqrt((F.col("clicks") + 1) / (events_of_ad + 2))), 0.5 / F.sqrt(events_of_ad + 3)
    counts = ads.groupBy("campaign_id", "clicks", "impressions").agg(F.count(F.lit(1)).alias("ads"))
    bounds = counts.groupBy("campaign_id").agg(
        F.greatest(F.max(angle - REACH * spread), F.lit(0.0)).alias("low"),
        F.least(F.max(angle + REACH * spread), F.lit(np.pi / 2)).alias("high"),
        F.min(spread).alias("finest"), F.ceil(F.count(F.lit(1)) / SLICE).alias("slices"))
    counts = counts.join(bounds, "campaign_id").withColumn(
        "slice", F.pmod(F.xxhash64("clicks", "impressions"), F.col("slices"))).checkpoint()
    logs = (
        counts.groupBy("campaign_id", "slice").applyInPandas(_sum_logs, "campaign_id string, logs array<double>")
        .groupBy("campaign_id").agg(F.collect_list("logs").alias("parts"))
        .select("campaign_id", F.reduce("parts", F.array_repeat(F.lit(0.0), CELLS + 1), lambda x, y: F.zip_with(x, y, lambda p, q: p + q)).alias("logs"))
    )
    shares = counts.join(logs, "campaign_id").drop("slice", "slices", "ads").mapInPandas(
        _shares, "campaign_id string, clicks long, impressions long, share double")
    return ads.join(shares, ["campaign_id", "clicks", "impressions"]).select("campaign_id", "ad_id", "clicks", "impressions", "share")
