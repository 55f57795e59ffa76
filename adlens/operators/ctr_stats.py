"""Statistics on click-through rates: intervals, tests, shrinkage and sampling."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions import measures as M
from adlens.functions.special import digamma, lgamma, trigamma, two_sided_normal_p

Z95 = 1.959964


def ad_counts(events: DataFrame) -> DataFrame:
    """Per ad with known ids: clicks ``k`` and interactions ``n`` (n > 0 only)."""
    per_ad = (
        events.where(F.col("campaign_id").isNotNull() & F.col("ad_id").isNotNull())
        .groupBy("campaign_id", "ad_id")
        .agg(M.click_count().alias("clicks"), M.impression_count().alias("_i"))
        .withColumn("interactions", F.col("clicks") + F.col("_i"))
        .drop("_i")
    )
    return per_ad.where(F.col("interactions") > 0)


def wilson_interval(events: DataFrame, z: float = Z95) -> DataFrame:
    """Each ad's CTR with its Wilson score interval (percent)."""
    ads = ad_counts(events)
    n = F.col("interactions").cast("double")
    p = F.col("clicks") / n
    z2 = F.lit(z * z)
    centre = p + z2 / (2 * n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    denom = 1 + z2 / n
    return ads.select(
        "campaign_id",
        "ad_id",
        "clicks",
        "interactions",
        (100 * p).alias("ctr"),
        (100 * (centre - half) / denom).alias("ctr_low"),
        (100 * (centre + half) / denom).alias("ctr_high"),
    )


def compare_with_rest_of_campaign(events: DataFrame) -> DataFrame:
    """Two-proportion z test of each ad's CTR against the rest of its campaign."""
    per_ad = (
        events.where(F.col("campaign_id").isNotNull() & F.col("ad_id").isNotNull())
        .groupBy("campaign_id", "ad_id")
        .agg(M.click_count().alias("clicks"), (M.click_count() + M.impression_count()).alias("interactions"))
    )
    # Campaign totals are an aggregate joined back, not a window, so a
    # campaign with very many ads is not gathered into one task.
    totals = per_ad.groupBy("campaign_id").agg(
        F.sum("clicks").alias("_k"), F.sum("interactions").alias("_n")
    )
    both = per_ad.join(totals, "campaign_id").select(
        "campaign_id",
        "ad_id",
        "clicks",
        "interactions",
        (F.col("_k") - F.col("clicks")).alias("rest_clicks"),
        (F.col("_n") - F.col("interactions")).alias("rest_interactions"),
    ).where((F.col("interactions") > 0) & (F.col("rest_interactions") > 0))
    n1 = F.col("interactions").cast("double")
    n2 = F.col("rest_interactions").cast("double")
    pooled = (F.col("clicks") + F.col("rest_clicks")) / (n1 + n2)
    root = F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    z = (F.col("clicks") / n1 - F.col("rest_clicks") / n2) / F.nullif(root, F.lit(0.0))
    scored = both.withColumn("z", z)
    return scored.withColumn("p_value", two_sided_normal_p("z"))


_TERMS = T.StructType(
    [T.StructField(name, T.DoubleType()) for name in ("ll", "ga", "gb", "haa", "hab", "hbb")]
)


def _likelihood_terms(alpha: float, beta: float):
    """Pandas UDF: weighted beta-binomial log-likelihood terms and derivatives per (k, n) pair."""

    @F.pandas_udf(_TERMS)
    def terms(k: pd.Series, n: pd.Series, w: pd.Series) -> pd.DataFrame:
        k = k.to_numpy(dtype=float)
        n = n.to_numpy(dtype=float)
        w = w.to_numpy(dtype=float)
        a, b, ab = alpha, beta, alpha + beta
        ll = lgamma(k + a) + lgamma(n - k + b) - lgamma(n + ab) - math.lgamma(a) - math.lgamma(b) + math.lgamma(ab)
        d_common = -digamma(n + ab) + digamma(np.array([ab]))[0]
        ga = digamma(k + a) - digamma(np.array([a]))[0] + d_common
        gb = digamma(n - k + b) - digamma(np.array([b]))[0] + d_common
        t_common = -trigamma(n + ab) + trigamma(np.array([ab]))[0]
        haa = trigamma(k + a) - trigamma(np.array([a]))[0] + t_common
        hbb = trigamma(n - k + b) - trigamma(np.array([b]))[0] + t_common
        return pd.DataFrame(
            {"ll": w * ll, "ga": w * ga, "gb": w * gb, "haa": w * haa, "hab": w * t_common, "hbb": w * hbb}
        )

    return terms


def _evaluate(pairs: DataFrame, alpha: float, beta: float):
    t = _likelihood_terms(alpha, beta)("k", "n", "w")
    row = pairs.select(t.alias("t")).agg(*[F.sum(f"t.{c}").alias(c) for c in _TERMS.names]).first()
    return row["ll"], np.array([row["ga"], row["gb"]]), np.array(
        [[row["haa"], row["hab"]], [row["hab"], row["hbb"]]]
    )


def fit_beta_prior(ads: DataFrame, max_iter: int = 100, tol: float = 1e-10):
    """Maximum-likelihood (alpha, beta) of a beta-binomial prior over ads' (clicks, interactions).

    The ads are reduced to distinct (k, n) pairs with a weight, stored with
    ``checkpoint()``; each Newton step (on log alpha, log beta, with a
    backtracking line search) is one distributed sum over those pairs.
    """
    pairs = (
        ads.groupBy(F.col("clicks").alias("k"), F.col("interactions").alias("n"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .checkpoint()
    )
    rate = F.col("k") / F.col("n")
    m = pairs.agg(
        (F.sum(F.col("w") * rate) / F.sum("w")).alias("mean"),
        (F.sum(F.col("w") * rate * rate) / F.sum("w")).alias("sq"),
    ).first()
    if m["mean"] is None:
        raise ValueError("no ads with interactions to fit a prior on")
    mean = min(max(m["mean"], 1e-6), 1 - 1e-6)
    var = max(m["sq"] - m["mean"] ** 2, 1e-12)
    strength = mean * (1 - mean) / var - 1
    strength = strength if strength > 0.1 else 10.0
    theta = np.log([mean * strength, (1 - mean) * strength])
    ll, g, h = _evaluate(pairs, *np.exp(theta))
    for _ in range(max_iter):
        a, b = np.exp(theta)
        g_t = g * np.array([a, b])
        h_t = h * np.outer([a, b], [a, b]) + np.diag(g_t)
        try:
            step = -np.linalg.solve(h_t, g_t)
            if g_t @ step <= 0:
                raise np.linalg.LinAlgError
        except np.linalg.LinAlgError:
            step = g_t / max(1.0, np.abs(g_t).max())
        step = np.clip(step, -5, 5)
        scale = 1.0
        while scale > 1e-8:
            cand = theta + scale * step
            ll_c, g_c, h_c = _evaluate(pairs, *np.exp(cand))
            if np.isfinite(ll_c) and ll_c >= ll - 1e-12 * abs(ll):
                break
            scale /= 2
        else:
            break
        moved = np.abs(cand - theta).max()
        theta, ll, g, h = cand, ll_c, g_c, h_c
        if moved < tol:
            break
    alpha, beta = np.exp(theta)
    return float(alpha), float(beta)


def smoothed_ctr(events: DataFrame) -> DataFrame:
    """Each ad's CTR shrunk toward a beta prior fitted over all ads; no rows without interactions."""
    ads = ad_counts(events).checkpoint()
    alpha, beta = (1.0, 1.0) if ads.isEmpty() else fit_beta_prior(ads)
    return ads.select(
        "campaign_id",
        "ad_id",
        "clicks",
        "interactions",
        (100 * F.col("clicks") / F.col("interactions")).alias("raw_ctr"),
        (100 * (F.col("clicks") + alpha) / (F.col("interactions") + alpha + beta)).alias("smoothed_ctr"),
        F.lit(alpha).alias("prior_alpha"),
        F.lit(beta).alias("prior_beta"),
    )


def sampled_campaign_ctr(sampled_events: DataFrame, fraction: float) -> DataFrame:
    """Campaign clicks, interactions and CTR estimated from a Bernoulli sample of records."""
    agg = sampled_events.groupBy("campaign_id").agg(
        M.click_count().alias("c"), (M.click_count() + M.impression_count()).alias("n")
    )
    return agg.select(
        "campaign_id",
        (F.col("c") / F.lit(fraction)).alias("est_clicks"),
        (F.col("n") / F.lit(fraction)).alias("est_interactions"),
        (F.lit(100.0) * M.ratio("c", "n")).alias("est_ctr"),
    )
