"""Repeated passages against brute force on made-up texts."""

import gc
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from adlens.llm import substring_dedup as sub

SCHEMA = "doc_id long, text string, row int, names string, open string, kept int, n int"


def brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept if gone else None))
    return out


def made_up_texts(seed, window):
    """Texts from few words, so that repeats of any length and periodic runs are common."""
    rng = random.Random(seed)

    def prose(n, kinds):
        return [f"w{int(rng.triangular(0, kinds, 0))}é" for _ in range(n)]

    shared = [prose(rng.randint(window - 3, 3 * window), 50) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [prose(rng.randint(0, 60), rng.choice([3, 50, 5000])) for _ in range(3)]
        parts += rng.sample(shared, rng.randint(0, 2)) + [["a"] * rng.choice([0, 0, 5, 60]), ["x", "y"] * rng.choice([0, 0, 30])]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t", "  "]).join(w for p in parts for w in p))
    return texts + texts[:5] + [texts[0]] * 10 + [None, "", " \n", "a", "a\x1cb c " * 50]


@pytest.mark.parametrize("seed,window,chunk", [(1, 35, 100_000), (2, 35, 50), (3, 8, 3000)])
def test_matches_brute_force(spark, monkeypatch, seed, window, chunk):
    monkeypatch.setattr(sub, "CHUNK_WORDS", chunk)
    texts = made_up_texts(seed, window)
    docs = spark.createDataFrame([(i, t, 1, "a", "b", 2, 3) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in sub.drop_repeated_passages(docs, window).collect()}
    assert got == dict(enumerate(brute_force(texts, window)))


def test_symbols_follow_from_their_ranges():
    """Wherever a symbol's words stand, they give the same symbol."""
    rng = np.random.default_rng(8)
    for kinds in (2, 5, 1000):
        word = rng.integers(1, kinds + 1, 3000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        name, low, high = sub.recompress(word)
        for i in rng.choice(len(name), 60):
            if 0 < low[i] and high[i] < len(word):
                around = rng.integers(1, kinds + 1, (2, 40)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
                again, low2, high2 = sub.recompress(np.r_[around[0], word[low[i] : high[i]], around[1]])
                assert name[i] in again[(low2 >= 40) & (high2 <= 40 + high[i] - low[i])]


def test_a_chunk_leaves_nothing_to_the_garbage_collector():
    """Its words would pile up, because bytes and arrays hardly ever start a collection."""
    gc.collect()
    sub.Chunk([[b"a", b"b"], [b"a"]])
    assert gc.collect() == 0


def test_odd_tables(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(None, passage, 1, None, None, 1, 1)] * 2 + [(None, None, None, None, None, None, None), (4, "q " + passage, 1, "", "", 1, 1)]
    got = sub.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept_text) for r in got if r.n_words) == [(0, 40, ""), (0, 40, ""), (4, 40, "q")]
    assert len(got) == 4 and sub.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
