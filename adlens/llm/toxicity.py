"""Toxic passages, found by a bidirectional recurrent network with attention over words and characters."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a window, and words between the starts of two windows.
WINDOW, STRIDE = 32, 16
#: Labelled documents that are used for training at most.
TRAINING_ROWS = 5_000
#: Training documents that must hold a word for it to have an embedding of its own.
WORD_DOCS = 3
#: Rows of the character table, which sequences of 3 and of 5 bytes share by hash.
GRAM_ROWS = 1 << 16
EMBEDDING, HIDDEN = 6, 8
#: Distinct words whose inputs a process remembers, about 100 MB.
MEMORY = 250_000

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words' byte sequences, and where each word's begin. Every word has one at least."""
    marked = [b"<" + w.encode() + b">" for w in words]
    data = np.frombuffer(b"".join(marked) + b"\0" * 4, np.uint8).astype(np.uint64)
    length = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(length)
    left = np.repeat(ends, length) - np.arange(ends[-1])  # bytes from here to the word's end
    code, rows = np.zeros(int(ends[-1]), np.uint64), np.full((int(ends[-1]), 2), -1)
    for i in range(5):
        code = code * np.uint64(257) + data[i : i + len(code)] + np.uint64(1)
        if i in (2, 4):
            row = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 16)
            rows[:, i // 4] = np.where(left > i, row % np.uint64(GRAM_ROWS), -1)
    n = (rows >= 0).sum(axis=1)
    starts = np.r_[0, np.cumsum(n)][ends - length]
    return rows[rows >= 0], starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Gated recurrent units in both directions, and an attention-weighted mean of their states."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.row: dict[str, int] = {}  # of words with an embedding; all others have row 0

        def draw(*shape, scale=None):
            return (rng.standard_normal(shape) * (scale or shape[0] ** -0.5)).astype(np.float32)

        self.p = {
            "word": np.zeros((1, EMBEDDING), np.float32), "char": draw(GRAM_ROWS, EMBEDDING, scale=0.1),
            "key": draw(2 * HIDDEN, HIDDEN), "look": draw(HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }
        for d in "fb":
            self.p |= {f"w{d}": draw(2 * EMBEDDING, 3 * HIDDEN), f"u{d}": draw(HIDDEN, 3 * HIDDEN), f"c{d}": np.zeros(3 * HIDDEN, np.float32)}

    def characters(self, words: list[str]) -> np.ndarray:
        """Mean embedding of each word's byte sequences."""
        if not words:
            return np.zeros((0, EMBEDDING), np.float32)
        rows, starts = _grams(words)
        n = np.diff(np.r_[starts, len(rows)])
        return np.add.reduceat(self.p["char"][rows], starts, axis=0) / n[:, None].astype(np.float32)

    def character_gradient(self, grams: np.ndarray, starts: np.ndarray, d: np.ndarray) -> np.ndarray:
        """Gradient of the character table, from that of the mean embeddings ``d`` of words with these ``grams``."""
        n = np.diff(np.r_[starts, len(grams)])
        share = np.repeat(d / n[:, None], n, axis=0)
        return np.stack([np.bincount(grams, column, GRAM_ROWS) for column in share.T], axis=1).astype(d.dtype)

    def inputs(self, words: list[str]) -> np.ndarray:
        """Each word's own embedding beside that of its characters."""
        return np.hstack([self.p["word"][[self.row.get(w, 0) for w in words]], self.characters(words)])

    def projected(self, inputs: np.ndarray) -> np.ndarray:
        """What the inputs add to the gates of both directions."""
        return np.concatenate([inputs @ self.p[f"w{d}"] + self.p[f"c{d}"] for d in "fb"], axis=-1)

    def _run(self, gates: np.ndarray, there: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States of one direction; ``gates`` and ``there`` (1 at words) have time first."""
        steps, n, _ = gates.shape
        u, h = self.p[f"u{d}"], np.zeros((n, HIDDEN), np.float32)
        states = np.empty((steps, n, HIDDEN), np.float32)
        for t in range(steps) if d == "f" else reversed(range(steps)):
            past = h @ u
            zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN :] + r * past[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, new, past[:, 2 * HIDDEN :]))
            h = h + there[t] * (1 - z) * (new - h)
            states[t] = h
        return states

    def logits(self, gates: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of each window from ``projected`` inputs."""
        tapes = {d: [] if keep is not None else None for d in "fb"}
        half = 3 * HIDDEN
        states = np.concatenate([self._run(gates[:, :, :half], there, "f", tapes["f"]),
                                 self._run(gates[:, :, half:], there, "b", tapes["b"])], axis=2)
        seen = np.tanh(states @ self.p["key"])
        weight = np.exp(seen @ self.p["look"]) * there[:, :, 0] + 1e-9
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep.update(states=states, seen=seen, weight=weight, pooled=pooled, **tapes)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, inputs: np.ndarray, there: np.ndarray, truth: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss for all weights but the tables, and for the inputs."""
        kept: dict = {}
        score = self.logits(self.projected(inputs), there, kept)
        p, g = self.p, {}
        states, seen, weight, pooled = (kept[k] for k in ("states", "seen", "weight", "pooled"))
        error = ((_sigmoid(score) - truth) / len(truth)).astype(np.float32)
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * p["out"]
        d_weight = (states * d_pooled).sum(axis=2)
        d_attention = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["look"] = np.einsum("tnh,tn->h", seen, d_attention)
        d_seen = d_attention[:, :, None] * p["look"] * (1 - seen**2)
        g["key"] = np.einsum("tns,tnh->sh", states, d_seen)
        d_states = weight[:, :, None] * d_pooled + d_seen @ p["key"].T
        d_inputs = np.zeros_like(inputs)
        for i, d in enumerate("fb"):
            u, gate = p[f"u{d}"], np.zeros((*inputs.shape[:2], 3 * HIDDEN), np.float32)
            g[f"u{d}"] = np.zeros_like(u)
            dh = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            for t, h, z, r, new, past in reversed(kept[d]):
                dh = dh + d_states[t, :, i * HIDDEN : (i + 1) * HIDDEN]
                live = dh * there[t]
                d_new = live * (1 - z) * (1 - new**2)
                d_past = np.hstack([-live * (new - h) * z * (1 - z), d_new * past * r * (1 - r), d_new * r])
                gate[t] = np.hstack([d_past[:, : 2 * HIDDEN], d_new])
                g[f"u{d}"] += h.T @ d_past
                dh = dh - live * (1 - z) + d_past @ u.T
            g[f"w{d}"], g[f"c{d}"] = np.einsum("tne,tng->eg", inputs, gate), gate.sum(axis=(0, 1))
            d_inputs += gate @ p[f"w{d}"].T
        return g, d_inputs


def windows(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word numbers, with 0 where no word is."""
    n = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((n - 1) * STRIDE + WINDOW, np.int64)
    padded[: len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def train(texts: list[str | None], toxic: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> Network:
    """Fit the network to whole texts and their labels.

    A text is as toxic as its worst window, so each epoch learns from the window
    that scores highest. The first value in the embedding of a word or byte
    sequence starts at its log-odds in toxic texts, shrunk towards 0 where it is
    rare. Both tables are then trained with the other weights.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    number: dict[str, int] = {}
    coded = [np.array([number.setdefault(w, len(number) + 1) for w in words_of(t)], np.int64) for t in texts]
    words = list(number)
    toxic = toxic.astype(np.float32)
    share = float(np.clip(toxic.mean(), 0.01, 0.99)) if len(toxic) else 0.5

    def log_odds(held: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each key, its shrunk log-odds in toxic texts and the number of texts that hold it."""
        seen = np.zeros((2, size))
        for keys, bad in zip(held, toxic):
            seen[int(bad), keys] += 1
        return np.log((seen[1] + 20 * share) / (seen[0] + 20 * (1 - share)) * (1 - share) / share), seen.sum(axis=0)

    distinct = [np.unique(ids) for ids in coded]
    odds, n_docs = log_odds(distinct, len(words) + 1)
    frequent = np.flatnonzero(n_docs >= WORD_DOCS)
    net.row = {words[i - 1]: row for row, i in enumerate(frequent, 1)}
    net.p["word"] = np.vstack([net.p["word"], (rng.standard_normal((len(frequent), EMBEDDING)) * 0.1).astype(np.float32)])
    net.p["word"][1:, 0] = odds[frequent]
    rows = np.zeros(len(words) + 1, np.int64)
    rows[frequent] = np.arange(1, len(frequent) + 1)
    if words:
        grams, starts = _grams(words)
        of_word = np.split(grams, starts[1:])
        net.p["char"][:, 0] = log_odds(
            [np.unique(np.concatenate([of_word[i - 1] for i in ids])) if len(ids) else ids for ids in distinct], GRAM_ROWS)[0]

    views = [windows(ids) for ids in coded]
    owner = np.repeat(np.arange(len(views)), [len(v) for v in views])
    flat = np.concatenate(views) if views else np.zeros((0, WINDOW), np.int64)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    step = 0
    for _ in range(epochs):
        table = np.hstack([net.p["word"][rows], np.vstack([np.zeros((1, EMBEDDING), np.float32), net.characters(words)])])
        score = score_windows(net, net.projected(table), flat)
        best = np.lexsort((-score, owner))[np.searchsorted(owner, np.arange(len(views)))]
        for at in np.array_split(rng.permutation(len(views)), max(1, len(views) // batch)):
            chosen = flat[best[at]].T
            if not chosen.size:
                continue
            there = (chosen > 0).astype(np.float32)[:, :, None]
            held, place = np.unique(chosen, return_inverse=True)
            held = held[held > 0]
            place = place.reshape(chosen.shape) - (chosen.min() == 0)  # -1 where no word is, for the last row
            chars = np.vstack([net.characters([words[i - 1] for i in held]), np.zeros((1, EMBEDDING), np.float32)])
            inputs = np.concatenate([net.p["word"][rows[chosen]], chars[place]], axis=2)
            g, d_inputs = net.gradients(inputs, there, toxic[at])
            d_chars = np.zeros_like(chars)
            np.add.at(d_chars, place, d_inputs[:, :, EMBEDDING:] * there)
            if len(held):
                g["char"] = net.character_gradient(*_grams([words[i - 1] for i in held]), d_chars[:-1])
            g["word"] = np.zeros_like(net.p["word"])
            np.add.at(g["word"], rows[chosen], d_inputs[:, :, :EMBEDDING] * there)
            g["word"][0] = 0
            step += 1
            for k in g:  # Adam
                m, v = moments[k]
                m += 0.1 * (g[k] - m)
                v += 0.001 * (g[k] ** 2 - v)
                net.p[k] -= (rate / 10 if k == "char" else rate) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def score_windows(net: Network, table: np.ndarray, index: np.ndarray, at_once: int = 2048) -> np.ndarray:
    """Scores of windows whose words are rows of ``table``; row 0 stands for no word."""
    parts = [index[i : i + at_once].T for i in range(0, len(index), at_once)]
    return np.concatenate([net.logits(table[p], (p > 0).astype(np.float32)[:, :, None]) for p in parts] or [np.zeros(0, np.float32)])


class Scorer:
    """Scores texts and remembers what each word adds to the gates."""

    def __init__(self, net: Network):
        self.net = net
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.table = np.zeros((1024, 6 * HIDDEN), np.float32)

    def _numbers(self, words: list[str]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.number]
        if new:
            first = len(self.number) + 1
            if first + len(new) > len(self.table):
                self.table = np.vstack([self.table, np.zeros((max(len(self.table), len(new)), 6 * HIDDEN), np.float32)])
            self.table[first : first + len(new)] = self.net.projected(self.net.inputs(new))
            self.number.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The highest probability over all windows of each text."""
        if len(self.number) > MEMORY:
            self._forget()
        views = [windows(self._numbers(words_of(t))) for t in texts]
        if not views:
            return np.zeros(0)
        scores = score_windows(self.net, self.table, np.concatenate(views))
        begins = np.cumsum([0, *map(len, views[:-1])])
        return _sigmoid(np.maximum.reduceat(scores, begins)).astype(float)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Network:
    """Train on at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return train([t if isinstance(t, str) else None for t in sample["text"]], sample["label"].to_numpy(dtype=float) > 0)


def toxicity_scores(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).

    The score is that of the worst of all overlapping windows. Scores depend on
    the text alone. A null text counts as empty and gets the score of a window
    without words. One pass over the rows without a shuffle.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                score = scorer.score(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        judge, f"doc_id {id_type}, score double, predicted int")
