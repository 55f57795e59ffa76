"""Whitened embeddings against numpy on small made-up vectors."""

import math

import numpy as np
import pytest

from adlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, index int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2, "w") for i, v in vectors], SCHEMA).repartition(5)


def test_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # several blocks
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((150, 6)) @ rng.standard_normal((6, 6))).astype("f4")
    good[7] = good[3]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = list(enumerate(good.tolist())) + [(900 + i, v) for i, v in enumerate(odd)] + [(5, good[5].tolist()), (None, good[9].tolist())]
    got = whitening.whiten(table(spark, rows), components=4).collect()
    assert sorted(r.vec_id for r in got if r.vec_id is not None) == sorted([*range(150), 5])

    x = np.floor(1024 * np.vstack([good, good[5], good[9]]).astype(float)).astype(int)
    n = len(x)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    variance, axes = variance[::-1][:4], axes[:, ::-1][:, :4]
    want = (x - x.mean(0)) @ axes / np.sqrt(variance)
    first = next(r for r in got if r.vec_id == 0)
    want *= np.sign(want[0] * np.array(first.whitened))
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]
    for r in got:
        i = 9 if r.vec_id is None else r.vec_id
        assert r.n == n and int(r.deviation) == exact[i] and r.identity_error < 1e-9
        assert r.whitened == pytest.approx(want[i].tolist(), abs=1e-8)
        assert r.explained == pytest.approx((variance / np.trace(np.cov(x.T, bias=True))).tolist())


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 5, [(1, None)]])
def test_no_variance_gives_no_rows(spark, vectors):
    df = whitening.whiten(table(spark, vectors))
    assert df.count() == 0 and "whitened" in df.columns


def test_missing_dimensions_have_no_component(spark):
    flat = [(i, [float(i % 7), 1.0, 2.0 * (i % 7)]) for i in range(40)]
    assert {len(r.whitened) for r in whitening.whiten(table(spark, flat)).collect()} == {1}
