"""Collocations against plain counting on made-up texts."""

import gc
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adlens.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, phrase string, size int, n int, shard int"


def brute_force(rows, least, first):
    seen, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                seen[lang].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in seen.items():
        ranked = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(n >= least and 100 * n >= 50 * a for q, n in f.items() if len(q) == 3 > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards,slots,chunk", [(3, 1 << 16, 10**6), (2, 1 << 5, 300)])
def test_matches_brute_force(spark, monkeypatch, shards, slots, chunk):
    monkeypatch.setattr(co, "CHUNK_WORDS", chunk)
    rng = random.Random(shards)
    terms = ["New York", "são paulo city", "x y", "x y z", "Ünder way", "\x1cq w"]
    rows = []
    for i in range(300):
        words = [rng.choice([f"w{int(rng.expovariate(0.05))}", rng.choice(terms)]) for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "en", "de", None, "und"])))
    rows += [(None, "en"), ("", None), ("a", "xx"), ("b b b b b " * 20, "en")] + rows[:20]
    docs = spark.createDataFrame([(i, t, lang, "p", 1, 2, 3) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = sorted(map(tuple, co.collocations(docs, 6, 40, shards=shards, slots=slots).collect()))
    assert got == brute_force(rows, 6, 40) and len({r[0] for r in got}) == 3


def test_a_phrase_sees_each_shard_once_when_its_slot_was_marked_early():
    words = co.Words()
    words.add(b"a b c")
    reached = [np.full(8, 1, np.uint8), np.zeros(8, np.uint8)]  # the words got there in step 1, other pairs in step 0
    found = [n.tolist() for step in range(9) for size, _, n in co.count_phrases(words, "en", step, 3, reached) if size == 3]
    assert found == [[1]] * 3


def test_words_leave_nothing_to_the_garbage_collector():
    gc.collect()
    co.Words().add(b"a b a")
    assert gc.collect() == 0


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
