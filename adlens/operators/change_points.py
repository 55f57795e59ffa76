"""Lasting changes in a campaign's click-through rate."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions.timebuckets import utc_day


def best_cut(clicks: np.ndarray, events: np.ndarray, penalty: float) -> list[int]:
    """Where to start each run of days, so that a constant rate per run fits best after a ``penalty`` per run.

    The best cut of the first days is the best cut of fewer days and one more run.
    The memory is a few numbers per day.
    """
    k, n = np.r_[0, np.cumsum(clicks)].astype(float), np.r_[0, np.cumsum(events)].astype(float)
    best, begin = np.zeros(len(k)), np.zeros(len(k), int)
    for end in range(1, len(k)):
        hit, all_ = k[end] - k[:end], n[end] - n[:end]
        miss = all_ - hit
        fit = hit * np.log(np.maximum(hit, 1) / all_) + miss * np.log(np.maximum(miss, 1) / all_)
        total = best[:end] + fit - penalty
        begin[end] = total.argmax()
        best[end] = total[begin[end]]
    starts, at = [], len(k) - 1
    while at:
        at = int(begin[at])
        starts.append(at)
    return starts[::-1]


def ctr_change_points(events: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Runs of days on which each campaign's click-through rate stayed the same; every run but the first starts with a change.

    Takes events counted once. They are added up per campaign and UTC day first, so
    a campaign's task holds a row per day, however busy the campaign is.
    """
    seen = events.where((M.is_click() | M.is_impression()) & F.col("campaign_id").isNotNull() & F.col("event_time").isNotNull())
    daily = seen.groupBy("campaign_id", utc_day("event_time").alias("day")).agg(
        M.click_count().alias("clicks"), F.count(F.lit(1)).alias("interactions"))

    def runs(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        starts = best_cut(days["clicks"].to_numpy(), days["interactions"].to_numpy(), penalty)
        run = np.repeat(starts, np.diff([*starts, len(days)]))
        return days.groupby(run).agg(
            campaign_id=("campaign_id", "first"), start_day=("day", "first"), end_day=("day", "last"),
            clicks=("clicks", "sum"), interactions=("interactions", "sum"))

    return daily.groupBy("campaign_id").applyInPandas(
        runs, "campaign_id string, start_day date, end_day date, clicks long, interactions long"
    ).withColumn("ctr", M.ctr_percent("clicks", "interactions"))
