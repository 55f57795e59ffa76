"""Shared audiences and ad rotation against plain computations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adlens.operators import rotation


def _events(counts):
    rows = []
    for (campaign, ad), (clicks, impressions) in counts.items():
        rows += [(campaign, ad, "click")] * clicks + [(campaign, ad, "impression")] * impressions
    return rows + [("c0", "a0", "Click"), ("other", "a0", "click")]


def test_shares_equal_simulated_chances(spark):
    rng = np.random.default_rng(3)
    counts = {("c0", f"a{i}"): (int(k), int(n)) for i, (k, n) in enumerate([(0, 0), (0, 9), (3, 4), (30, 45), (300, 460), (300, 460), (9, 0)])}
    counts |= {("c1", f"b{i}"): (int(rng.integers(0, 40)), int(rng.integers(0, 40))) for i in range(60)} | {("c2", "only"): (0, 3)}
    events = spark.createDataFrame(_events(counts), "campaign_id string, ad_id string, event_type string")
    catalog = spark.createDataFrame(list(counts), "campaign_id string, ad_id string")
    got = {(r.campaign_id, r.ad_id): r for r in rotation.rotation_shares(events, catalog).collect()}
    assert {k: (r.clicks, r.impressions) for k, r in got.items()} == counts
    for campaign in ("c0", "c1", "c2"):
        ads = [k for k in counts if k[0] == campaign]
        rates = np.array([rng.beta(1 + counts[k][0], 1 + counts[k][1], 200_000) for k in ads])
        best = np.bincount(rates.argmax(axis=0), minlength=len(ads)) / 200_000
        assert [got[k].share for k in ads] == pytest.approx(best.tolist(), abs=0.006)
        assert sum(got[k].share for k in ads) == pytest.approx(1, abs=0.002)
    assert got["c0", "a4"].share == got["c0", "a5"].share and got["c2", "only"].share == pytest.approx(1)


def test_shares_of_ads_with_very_different_traffic():
    """Two ads with many events, which a fixed grid would not tell apart, and a new one."""
    pairs = np.array([[50_000_000, 50_000_000], [50_010_000, 49_990_000], [0, 0]])
    angle, spread = np.arcsin(np.sqrt((pairs[:, 0] + 1) / (pairs.sum(1) + 2))), 0.5 / np.sqrt(pairs.sum(1) + 3)
    at = rotation.grid((angle - 8 * spread).max(), min((angle + 8 * spread).max(), np.pi / 2), spread.min())
    cells, logs = rotation.distributions(pairs[:, 0], pairs[:, 1], at)
    others = np.exp(logs.sum(0) - logs)
    share = (cells * (others[:, 1:] + others[:, :-1]) / 2).sum(1)
    assert share[2] == pytest.approx(0.5, abs=0.01) and share[1] == pytest.approx(0.5 * 0.921, abs=0.01)


def test_many_different_counts_are_added_in_slices(spark, monkeypatch):
    counts = {("c", f"a{i}"): (i % 9, i % 7) for i in range(40)}
    events = spark.createDataFrame(_events(counts), "campaign_id string, ad_id string, event_type string")
    catalog = spark.createDataFrame(list(counts), "campaign_id string, ad_id string")
    whole = {r.ad_id: r.share for r in rotation.rotation_shares(events, catalog).collect()}
    monkeypatch.setattr(rotation, "SLICE", 4)
    assert {r.ad_id: r.share for r in rotation.rotation_shares(events, catalog).collect()} == pytest.approx(whole)
