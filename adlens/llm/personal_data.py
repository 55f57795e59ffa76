"""Personal data in texts: fixed patterns, and a skip-chain random field that labels their variants alike."""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

# The patterns are linear in the text: possessive repeats never give characters back.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,3}[0-9])++")
_NOT_DIGIT = re.compile("[^0-9]+")
_MENTION = re.compile(r"[A-Za-z0-9._%+-]++")
_WORD_BEFORE = re.compile(r"([^\W\d_]++)[\W_]*+$")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _parts_fit(address: str) -> bool:
    """Whether each part is at most 255. Parts can have any number of leading zeros."""
    parts = [p.lstrip("0") for p in address.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, by kind and then start."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            out.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    out += [(1, *m.span()) for m in _IP.finditer(text) if _parts_fit(m[0])]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def _candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Other long numbers, and further mentions of the names in e-mail addresses."""
    found = [m.span() for m in _NUMBER.finditer(text) if len(_NOT_DIGIT.sub("", m[0])) >= 7]
    if names := {text[a:b].partition("@")[0] for kind, a, b in known if kind == 0}:
        mentions = ((m.start(), m[0].rstrip(".")) for m in _MENTION.finditer(text))
        found += [(a, a + len(name)) for a, name in mentions if name in names]
    taken = sorted((a, b) for _, a, b in known)
    begins = [a for a, _ in taken]
    furthest = np.maximum.accumulate([b for _, b in taken]) if taken else []
    free = []
    for a, b in sorted(found):
        before = int(np.searchsorted(begins, b)) if taken else 0
        if not before or furthest[before - 1] <= a:
            free.append((a, b))
    return free


#: Labels of a token are 0 for none, and then the kinds.
LABELS = 1 + len(KINDS)
SHAPES = 11
#: Features that the word before a token can set, by its hash.
CONTEXTS = 64


def _shape(text: str, a: int, b: int) -> tuple:
    """What a token looks like. A match has nothing here that a variant of it must lack, such as a prefix."""
    token = text[a:b].partition("@")[0]
    digits = _NOT_DIGIT.sub("", token)
    letters, dots = any(map(str.isalpha, token)), token.count(".") == 3
    inside = text[a - 1 : a].isalnum() or text[b : b + 1].isalnum()
    broken = not letters and (not _parts_fit(token) if dots and token.replace(".", "").isdigit() else len(digits) >= 13 and not _luhn(digits))
    return (1, not letters and 9 <= len(digits) < 13, not letters and len(digits) >= 13,
            "(" in token, "-" in token, dots, letters, letters and not token.isalpha(), token.isdigit(), inside, broken)


class Graph:
    """Tokens of one text, each linked to the next and to the next one that is equal or similar.

    The tokens are the pattern matches, the numbers and names that could be
    variants of one, and the ordinary word before each of these. Such a word is a
    feature of the token behind it, so the two need no link.
    """

    def __init__(self, text: str):
        self.known = pattern_spans(text)
        free = _candidates(text, self.known)
        tokens, done = [], 0
        for a, b, kind in sorted([(a, b, kind + 1) for kind, a, b in self.known] + [(a, b, -1) for a, b in free]):
            if word := _WORD_BEFORE.search(text, max(done, a - 40), a):
                tokens.append((*word.span(1), 0))
            tokens.append((a, b, kind))
            done = max(done, b)
        self.spans = [(a, b) for a, b, _ in tokens]
        self.label = np.array([k for _, _, k in tokens], np.int64)  # -1 where the field decides
        self.features = np.zeros((len(tokens), SHAPES + CONTEXTS))
        self.skips: list[tuple[int, int]] = []
        last: dict[str, int] = {}
        before = ""
        for i, (a, b) in enumerate(self.spans):
            shape = _shape(text, a, b)
            self.features[i, :SHAPES] = shape
            self.features[i, SHAPES + zlib.crc32(before.lower().encode()) % CONTEXTS] = 1
            token = text[a:b]
            before = token if self.label[i] == 0 else ""
            key = token.partition("@")[0] if shape[6] else _NOT_DIGIT.sub("", token)[-7:]
            if key in last:
                self.skips.append((last[key], i))
            last[key] = i
        others = np.flatnonzero(self.label).tolist()
        self.chain = [(i, j) for i, j in zip(others, others[1:]) if self.spans[j][0] - self.spans[i][1] <= 40]


class Field:
    """Potentials of the random field: of a token's shape and context, of neighbours and of similar tokens.

    Before training, similar tokens are expected to share their label. Where
    texts say nothing else, this stays so.
    """

    def __init__(self):
        self.own, self.chain, self.skip = np.zeros((SHAPES + CONTEXTS, LABELS)), np.zeros((LABELS, LABELS)), 2 * np.eye(LABELS)

    def fit(self, graphs: list[Graph], steps: int = 500, rate: float = 0.5, decay: float = 1e-3) -> "Field":
        """Pseudo-likelihood: predict each token's label from its features and its neighbours' labels.

        A number or name that no pattern matches counts as none. Those linked to
        a match are left out, because their true label is what the field is asked for.
        """
        rows, truth = [], []
        for g in graphs:
            label = np.maximum(g.label, 0)
            near = np.zeros((len(label), 2, LABELS))
            for kind, edges in enumerate((g.chain, g.skips)):
                for a, b in edges:
                    near[a, kind, label[b]] += 1
                    near[b, kind, label[a]] += 1
            sure = (g.label >= 0) | (near[:, 1, 1:].sum(axis=1) == 0)
            rows.append(np.hstack([g.features, near.reshape(len(near), -1)])[sure])
            truth.append(label[sure])
        prior = np.vstack([self.own, self.chain, self.skip])
        x = np.vstack([np.zeros((0, len(prior))), *rows])
        y = np.eye(LABELS)[np.concatenate([np.zeros(0, np.int64), *truth])]
        scale = np.maximum(1, x.sum(axis=1, keepdims=True) / 4)  # a token with very many neighbours takes smaller steps
        w = prior.copy()
        for _ in range(steps if len(x) else 0):
            score = x @ w
            p = np.exp(score - score.max(axis=1, keepdims=True))
            w += rate * (x.T @ ((y - p / p.sum(axis=1, keepdims=True)) / scale) / len(x) - decay * (w - prior))
        self.own, chain, skip = np.split(w, [len(self.own), len(self.own) + LABELS])
        self.chain, self.skip = (chain + chain.T) / 2, (skip + skip.T) / 2
        return self

    def beliefs(self, g: Graph, rounds: int = 20) -> np.ndarray:
        """Each token's label probabilities after loopy message passing; matches and ordinary words keep their label."""
        own = g.features @ self.own
        fixed = g.label >= 0
        own[fixed] = -50 * (1 - np.eye(LABELS)[g.label[fixed]])
        pairs = np.array(g.chain + g.skips, np.int64).reshape(-1, 2)
        a, b = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        kind = np.tile(np.arange(len(pairs)) >= len(g.chain), 2).astype(int)
        back = np.r_[np.arange(len(pairs), 2 * len(pairs)), np.arange(len(pairs))]
        potential, sent = np.exp(np.stack([self.chain, self.skip])), np.zeros((len(a), LABELS))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, b, sent)
            out = total[a] - sent[back]
            out = np.log(np.einsum("el,elm->em", np.exp(out - out.max(axis=1, keepdims=True)), potential[kind]) + 1e-30)
            out -= out.max(axis=1, keepdims=True)
            done = not len(a) or np.abs(out - sent).max() < 1e-3
            sent = out
            if done:
                break
        total = own.copy()
        np.add.at(total, b, sent)
        p = np.exp(total - total.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def find_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The spans that match a pattern, and those with what the field adds; both by kind and start."""
    g = Graph(text)
    if (g.label >= 0).all():
        return g.known, g.known
    label = field.beliefs(g).argmax(axis=1)
    added = [(int(k) - 1, *g.spans[i]) for i, k in enumerate(label) if k and g.label[i] < 0]
    return g.known, sorted(g.known + added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


#: Texts that the field is trained on, about.
TRAINING_ROWS = 2_000


def fit(docs: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Train the field on about ``rows`` texts with numbers or addresses, chosen by a hash of id and text.

    At most twice as many texts reach the driver, also where one row is repeated very often.
    """
    likely = docs.select(id_col, F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike("[0-9]{3}|@"))
    every = max(1, likely.count() // rows)
    sample = likely.where(F.pmod(F.xxhash64(id_col, "text"), F.lit(every)) == 0).select("text").limit(2 * rows).collect()
    return Field().fit([g for g in (Graph(r["text"]) for r in sample) if len(g.label)])


def personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Returns ``doc_id``, ``matches`` (spans that match a pattern) and ``spans``
    (these and what the field adds). Spans are written ``kind:start:end`` in code
    points, end exclusive, comma-joined by kind and start.

    The field links equal and similar tokens of a text, however far apart, such as
    a phone number that is repeated without its prefix or the name of an e-mail
    address. Message passing then gives them consistent labels. A match always
    keeps its label. Other long numbers are judged in every text, by their shape,
    the word before them and their links.

    Each row has its result, also rows that are repeated or have no id. A null or
    empty text has no spans, and an empty table gives an empty result. One pass
    without a shuffle.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py() or "", field) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([written(f[i]) for f in found], pa.string()) for i in (0, 1))],
                ["doc_id", "matches", "spans"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        search, f"doc_id {id_type}, matches string, spans string")


