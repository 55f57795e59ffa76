"""The text operators against brute force, exact round trips and held-out rows, on small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlens.llm import exact_dedup, toxicity
from adlens.llm import personal_data as pii
from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.files import open_existing
from adlens.llm.jobs import find_personal_data, vocabulary
from adlens.llm.line_dedup import drop_repeated_runs, repeated_lines
from adlens.llm.mixing import fit_budget, mix
from adlens.llm.packing import pack, plan_windows
from adlens.llm.quality import good_documents, quality_rules, repeated_window_words
from adlens.llm.simhash import fingerprint, link_buckets, near_duplicates
from adlens.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from adlens.llm.warc import frame_sizes, parse_record, read_archives, read_frame, write_archives

# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, digest string, row int, fp int, version int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    some = [prose(rng, rng.randint(1, 400)) for _ in range(60)]
    odd = [None, "", "", " ", "\n\n", "a", "a  b", "a\tb", "A b", prose(rng, 9000), "x" * 5000, "é  ñ\n\n b\x1cc",
           "<|endoftext|> 漢字 Привет", "a b<|endoftext|>c, d <|startoftext|>"]
    return some + some[:7] + [some[0]] * 20 + [some[3].replace(" ", "\n", 2)] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0, 1, "d", 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null ids and rows that are repeated whole."""
    row = (7, "a b c " * 30, "en", "s", 0, 1, "d", 2, 3, 4)
    return spark.createDataFrame([row, row, (None, None, None, None, None, None, None, None, None, None)] * 2, SCHEMA)


def test_exact_duplicates(docs, texts):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    first = {}
    for i, t in enumerate(norm):
        first.setdefault(t, i)
    size = Counter(norm)
    want = {i: (first[t], size[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(norm)}
    for words in (1 << 10, 1):  # with one filter word nearly every text is taken for a repeat
        got = exact_duplicates(docs, filter_words=words).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(texts)


def test_exact_duplicates_with_a_filter_too_large_to_broadcast(docs, monkeypatch):
    want = sorted(exact_duplicates(docs).collect())
    monkeypatch.setattr(exact_dedup, "BROADCAST_WORDS", 0)
    assert sorted(exact_duplicates(docs).collect()) == want


def test_exact_duplicates_keeps_one_of_repeated_rows(odd_rows):
    kept = [r for r in exact_duplicates(odd_rows).collect() if r.kept]
    assert sorted((r.doc_id or 0, r.group_size) for r in kept) == [(0, 2), (7, 4)]


def test_packing_loses_no_token(docs, texts):
    coder = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids = {i: coder.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack(docs, vocabulary("word_bpe_49k.json")).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for spans, total in [(sorted(p), len(ids[i])) for i, p in pieces.items()] + [(sorted(w), None) for w in windows.values()]:
        ends = np.cumsum([0] + [n for _, n in spans])
        assert [s for s, _ in spans] == ends[:-1].tolist() and (ends[-1] == total if total else ends[-1] <= 4096)


def test_plan_fills_windows():
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 4096)
    counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
    plan = plan_windows(counts, 4096)
    placed, fill = Counter(), Counter()
    for length, _, per_window, repeats, first, _ in plan:
        placed[length] += per_window * repeats
        for w in range(first, first + repeats):
            fill[w] += length * per_window
    assert placed == counts and max(fill.values()) <= 4096
    assert lengths.sum() > 0.995 * 4096 * len(fill)


def test_line_dedup_deletes_later_runs_only(spark):
    rng = random.Random(9)
    passage = "\n".join(prose(rng, 14) for _ in range(5))
    long_line, short = prose(rng, 60), prose(rng, 12)
    own = [[prose(rng, 11) for _ in range(6)] for _ in range(30)]
    text = {i: "\n".join([*own[i][:3], passage if i % 3 else long_line, short, *own[i][3:]]) for i in range(30)}
    rows = [(i, t) for i, t in text.items()] + [(90, text[4]), (91, None), (92, ""), (93, "\n\n"), (94, text[5]), (94, text[5])]
    got = {r.doc_id: r for r in drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == text[0] and got[1].text == text[1]
    for i in range(2, 30):
        if i != 3:
            assert all(line in got[i].text.split("\n") for line in own[i])
            assert (passage.split("\n")[2] if i % 3 else long_line) not in got[i].text
    assert got[90].text == got[94].text == ""
    assert got[91].text is None and got[92].text == "" and got[93].text == "\n\n"


def test_line_dedup_reaches_past_long_lines(spark):
    rng = random.Random(10)
    passage = "\n".join([prose(rng, 100), prose(rng, 5)])
    rows = [(i, f"{prose(rng, 9)}\n{passage}\n{prose(rng, 9)}") for i in range(8)] + [(90, passage)]
    got = {r.doc_id: r.text for r in drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got.pop(0) == rows[0][1] and got.pop(90) == ""
    assert all(text.split("\n") == [rows[i][1].split("\n")[k] for k in (0, 3)] for i, text in got.items())


def test_line_dedup_matches_brute_force(spark):
    """Earlier documents hold other parts of a run, so no single copy covers it."""
    rng = random.Random(12)
    lines = [prose(rng, rng.choice((3, 9, 14, 33))) for _ in range(40)]
    rows = []
    for i in range(120):
        text = []
        for _ in range(3):
            at = rng.randrange(40)
            text += [prose(rng, 8), *lines[at : at + rng.randint(1, 14)]]
        rows.append((i, text))
    words = {line: len(line.split()) for _, text in rows for line in text}

    def repeats(least):
        """Lines inside a run of at least so many words that starts anywhere earlier."""
        seen, out = set(), set()
        for i, text in rows:
            for a in range(len(text)):
                runs = [(b, tuple(text[a:b])) for b in range(a + 1, len(text) + 1)]
                out.update((i, k) for b, run in runs if run in seen and sum(words[x] for x in run) >= least for k in range(a, b))
                seen.update(run for _, run in runs)
        return out

    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in rows], "doc_id long, text string")
    gone = {(r.doc, k) for r in repeated_lines(docs).collect() for k in r.positions}
    assert repeats(50) <= gone <= repeats(30) and len(repeats(50)) > 500
    cleaned = {r.doc_id: r for r in drop_repeated_runs(docs).collect()}
    for i, text in rows:
        kept = [line for k, line in enumerate(text) if (i, k) not in gone]
        assert (cleaned[i].text, cleaned[i].lines_deleted) == ("\n".join(kept), len(text) - len(kept))


def test_archives_round_trip(spark):
    rng = random.Random(3)
    big, bigger = prose(rng, 900), "é" * 600
    html = {1: big, 2: big, 3: None, 4: "small", 5: "small", 6: bigger, 7: big, 8: bigger, 9: "x" * 999, 10: "x" * 999}
    pages = spark.createDataFrame([(i, f"http://made.example/{i}\r\nX: y", h) for i, h in html.items()], "page_id long, url string, html string")
    index = write_archives(pages.repartition(3))
    owner = {1: 7, 2: 7, 6: 8}
    got = {r.page_id: r for r in read_archives(index).collect()}
    assert got.keys() == html.keys()
    for i, h in html.items():
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].refers_to, got[i].record_type) == (owner.get(i), "revisit" if i in owner else "response")
        assert got[i].payload == (None if i in owner else data)
    place = index.where("page_id = 4").first()
    with open_existing(place.path) as source:
        assert parse_record(read_frame(source, frame_sizes(source), place.frame), place.offset)[2] == b"small"
    assert read_archives(write_archives(pages.limit(0))).count() == 0


PLAIN_PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                  r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_matches(text):
    """Personal data by plain regular expressions: kind, start and end."""

    def valid(kind, token):
        digits = [int(c) for c in token if c.isdigit()]
        luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits))) % 10 == 0
        return (True, kind == 1 and all(int(p) <= 255 for p in token.split(".")), 13 <= len(digits) <= 19 and luhn,
                9 <= len(digits) <= 15)[kind]

    return [(k, *m.span()) for k, p in enumerate(PLAIN_PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]


def noisy_text(rng):
    return "".join(rng.choice(["@", ".", "-", "+", "1", "4", "25", "0", " ", "(", "a", "b_", "%", "x.y", "é"]) for _ in range(rng.randint(1, 40)))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(1)
    for _ in range(4000):
        text = noisy_text(rng)
        assert pii.pattern_spans(text) == plain_matches(text)


def test_personal_data_counts_and_digest(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, " ".join(noisy_text(rng) for _ in range(rng.randint(0, 9)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "0" * 6000 + ".1.1.1"), (603, "+1 (555) 010-0199 " * 400), (603, "4111 1111 1111 1111")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for i, text in rows:
        found = [(1, 0, 6006)] if i == 602 else plain_matches(text or "")  # int() takes no 6,000 digits
        named = ",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in found)
        want.append((i, *(sum(k == kind for k, _, _ in found) for kind in range(4)), hashlib.sha256(named.encode()).hexdigest()))
    got = find_personal_data(spark, str(tmp_path)).collect()
    assert sorted(r[:6] for r in got) == sorted(want)
    assert all(r.n_phone == 0 or "phone:" in r.spans for r in got)


def test_field_labels_variants_alike(spark):
    # Invented people and numbers.
    rng = random.Random(4)
    texts = []
    for i in range(200):
        phone, ip = f"+1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}", f"10.{i}.7.{i}"
        mail = f"person{i}@mail.example"
        texts.append(f"{prose(rng, 5)} {phone} {prose(rng, 9)} {phone} {ip} and {ip} {mail} {prose(rng, 9)} {mail} 7{i:08d}")
    text = "Ring +1 (401) 555-0144 today. Later: 401 555 0144. Order 99812345. Write jane.doe@made.example or ask jane.doe."
    docs = spark.createDataFrame([*enumerate(texts), (900, text), (901, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.personal_data(docs, pii.fit(docs)).where("doc_id >= 900").collect()}
    found = [tuple(map(int, s.split(":")[1:])) for s in got[900].spans.split(",")]
    assert {text[a:b] for a, b in found} == {"+1 (401) 555-0144", "401 555 0144", "jane.doe@made.example", "jane.doe"}
    assert got[901].spans == got[901].matches == ""


def test_field_judges_numbers_without_a_match_nearby():
    rng = random.Random(5)  # invented numbers
    texts = [f"{prose(rng, 9)} call +1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)} {prose(rng, 9)} order {rng.randint(10**9, 10**10)}"
             for _ in range(300)]
    field = pii.Field().fit([pii.Graph(t) for t in texts])
    text = "please call (401) 555-0144 about order 5550144401"
    known, found = pii.find_spans(text, field)
    assert not known and [(pii.KINDS[k], text[a:b]) for k, a, b in found] == [("phone", "(401) 555-0144")]


def test_simhash_groups(docs, texts):
    prints = [fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in label:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, label))}


def test_gray_index_finds_all_links():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 60, dtype=np.uint64)
    one = np.uint64(1)
    for _ in range(3):
        values = np.unique(np.r_[values, values ^ (one << rng.integers(0, 64, len(values)).astype(np.uint64))
                                 ^ (one << rng.integers(0, 64, len(values)).astype(np.uint64))])
    a, b = link_buckets(values, np.zeros(len(values), np.int64), pairs_at_once=3000)
    root = dict(zip(a.tolist(), b.tolist()))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    reach = np.arange(len(values))
    for _ in values:
        reach = np.array([reach[row].min() for row in near])
    groups = defaultdict(set)
    for v, r in zip(values.tolist(), reach.tolist()):
        groups[r].add(root.get(v, v))
    assert all(len(g) == 1 for g in groups.values()) and len(set().union(*groups.values())) == len(groups)


@pytest.mark.parametrize("ids", [[], [7], [5] * 3000, list(range(2500)), [2**31, 1, 1, 2**20]])
def test_token_code_round_trip(ids):
    ids = np.array(ids, "<u4")
    if len(ids) and ids.max() > 1 << 24:
        ids = ids % (1 << 24)
    assert (decode_blocks(len(ids), *encode_blocks(ids)) == ids).all()


def test_token_files(docs, texts):
    coder = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    start, want = 0, {}
    for i, t in enumerate(texts):
        ids = np.array([*coder.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    got = read_token_files(write_token_files(docs, vocabulary("byte_bpe_50k.json"))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_mix_meets_targets(docs, texts):
    rows = mix(docs).collect()
    assert len(rows) == len(texts) and rows and sorted(mix(docs).collect()) == sorted(rows)
    taken, whole = defaultdict(int), defaultdict(int)
    for r in rows:
        key = None if r.doc_id % 5 == 0 else f"s{r.doc_id % 3}"
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and r.taken <= 3 * r.size
        taken[key, r.target, r.source_size] += r.taken
        whole[key] += r.size
    assert len(taken) == 4 and all(size == whole[key] for key, _, size in taken)
    weight = {"s0": 1, "s1": 2, "s2": 3, None: 1}
    target, open_ = {}, set(weight)
    while True:  # shares by weight; what exceeds three times a source goes to the others
        left = sum(whole.values()) - sum(target.values())
        share = {k: left * weight[k] / sum(weight[x] for x in open_) for k in open_}
        full = {k for k in open_ if share[k] > 3 * whole[k]}
        target |= {k: 3 * whole[k] for k in full} if full else share
        open_ -= full
        if not full:
            break
    for (key, goal, _), words in taken.items():
        assert goal == pytest.approx(target[key]) and abs(words - goal) <= 2


def test_budget_is_met_exactly_where_possible():
    assert fit_budget(np.array([7, 5]), np.array([2, 3]), 12).tolist() == [1, 1]
    assert fit_budget(np.array([10]), np.array([5]), 34).tolist() == [3]


def test_quality_measures(docs, texts):
    for r in quality_rules(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                                 len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert repeated_window_words("a b c a b c".split()) == 6


def test_quality_keeps_prose_and_rejects_what_only_bytes_can_spell(spark):
    plain = ("The committee met in the spring to discuss how the old library could be opened again. Most members liked the plan, "
             "although several asked who would pay for new shelves, lamps and a better roof. A teacher offered to collect old books "
             "from families in nearby villages, and the mayor promised an answer before summer.")
    rng = random.Random(2)
    runes = " ".join("".join(chr(rng.randint(0x1200, 0x1340)) for _ in range(5)) for _ in range(80))
    docs = spark.createDataFrame([(1, plain, "en"), (2, runes, "en"), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in good_documents(docs).collect()] == [1]


def test_quality_rejects_labelled_junk_of_every_language(spark, sf_dir):
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = quality_rules(docs).where("not base_failed").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").collect()
    kept = defaultdict(list)
    for r in rows:
        kept[r.quality, r.lang if r.quality == 0 else None].append(r.kept)
    assert np.mean(kept.pop((1, None))) > 0.95
    assert len(kept) == 4 and all(np.mean(k) < 0.5 for k in kept.values())
    assert {r.doc_id for r in good_documents(docs).collect()} == {r.doc_id for r in quality_rules(docs).where("kept").collect()}


def test_toxicity_learns_words_and_scores_every_window(spark):
    rng = random.Random(6)
    bad = ["grobnik", "fulzor", "mepstik"]  # invented insults

    def text(toxic):
        words = prose(rng, rng.randint(3, 300)).split()
        for _ in range(2 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(bad))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 500").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, net).collect()}
    assert np.mean([got[i].predicted == y for i, _, y in rows[500:]]) > 0.97
    late = prose(rng, 3000) + " grobnik fulzor"
    odd = toxicity.toxicity_scores(spark.createDataFrame([(1, late), (2, None), (3, ""), (4, "...")], "doc_id long, text string"), net)
    score = {r.doc_id: r.score for r in odd.collect()}
    assert score[1] >= 0.5 and score[2] == score[3] == score[4] < 0.5


def test_network_gradients():
    net, rng = toxicity.Network(), np.random.default_rng(0)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x, there, truth = rng.standard_normal((5, 3, 2 * toxicity.EMBEDDING)), np.ones((5, 3, 1)), np.array([1.0, 0, 1])
    there[3:, 1] = 0

    def loss():
        p = 1 / (1 + np.exp(-net.logits(net.projected(x), there)))
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    gradient, _ = net.gradients(x, there, truth)
    for name, g in gradient.items():
        at, step = (0,) * g.ndim, 1e-4
        old = net.p[name][at]
        net.p[name][at] = old + step
        up = loss()
        net.p[name][at] = old - step
        assert (up - loss()) / (2 * step) == pytest.approx(g[at], abs=1e-4)
        net.p[name][at] = old


def test_character_gradient():
    net, rng = toxicity.Network(), np.random.default_rng(1)
    net.p["char"] = net.p["char"].astype(float)
    words, d = ["abc", "abcd", "é", "abc"], rng.standard_normal((4, toxicity.EMBEDDING))
    grams, starts = toxicity._grams(words)
    gradient = net.character_gradient(grams, starts, d)
    assert set(np.flatnonzero(gradient.any(axis=1))) == set(grams)
    for row in set(grams):
        before = (net.characters(words) * d).sum()
        net.p["char"][row, 2] += 1e-3
        assert ((net.characters(words) * d).sum() - before) / 1e-3 == pytest.approx(gradient[row, 2], abs=1e-6)


def all_operators(docs):
    coder = vocabulary("word_bpe_49k.json")
    yield from (exact_duplicates(docs), drop_repeated_runs(docs), near_duplicates(docs), pack(docs, coder), mix(docs))
    yield from (quality_rules(docs), good_documents(docs), read_token_files(write_token_files(docs, coder)))
    yield from (pii.personal_data(docs, pii.fit(docs)), toxicity.toxicity_scores(docs, toxicity.Network()))


def test_empty_tables(empty):
    assert [df.count() for df in all_operators(empty)] == [0] * 10


def test_null_ids_and_repeated_rows(odd_rows):
    counts = [df.count() for df in all_operators(odd_rows)]
    assert counts[:6] + counts[7:] == [6] * 9 and counts[6] <= 4


def test_pipeline_keeps_columns_until_packing(spark):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        docs = stage(spark, docs, "").cache()
        assert docs.count() > 0
    assert "sequence_id" in docs.columns


def test_pipeline_tells_rows_apart_without_unique_ids(spark):
    import corpus_pipeline

    rng = random.Random(12)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(None, a, "s"), (5, a, "s"), (5, a, "s"), (None, b, "s"), (None, b, "s"), (5, c, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(5, a, "s"), (None, b, "s"), (5, c, "s")])
    # The only source is due all its words, so each row enters once.
    assert Counter(map(tuple, corpus_pipeline.mixed_sources(spark, docs, "").collect())) == Counter(rows)


def test_pipeline_keeps_columns_of_any_name(spark):
    import corpus_pipeline

    rng = random.Random(3)
    own = {"doc": "x", "row": 5, "copy": 5, "copies": 6, "lines_deleted": 7, "_row": 8, "rank": 9, "size": 10}
    names = {k: "string" if isinstance(v, str) else "int" for k, v in own.items()}
    passage = "\n".join(prose(rng, 15) for _ in range(5))
    texts = [passage, "\n\n" + passage + "\n \n", prose(rng, 90), prose(rng, 80), "\n\n"]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", *own.values()) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, " + ", ".join(f"`{k}` {v}" for k, v in names.items()))
    for stage, left in ((corpus_pipeline.without_repeated_passages, [0, 2, 3]), (corpus_pipeline.without_near_copies, [0, 2, 3]),
                        (corpus_pipeline.mixed_sources, [0, 2, 3])):
        docs = stage(spark, docs, "").cache()
        rows = [r.asDict() for r in docs.collect()]
        assert sorted(r["doc_id"] for r in rows) == left, stage
        assert all(r["text"] == texts[r["doc_id"]] and {k: r[k] for k in own} == own for r in rows)
