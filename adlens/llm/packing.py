"""Packing of tokenised documents into fixed windows by non-negative least squares."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import rank_within, stored
from adlens.llm.tokens import encoder, forget_when_idle

PIECES = "doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens cut into whole windows and one shorter rest.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit
    integers. Texts are encoded once and never shuffled.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in forget_when_idle(batches):
            source, start, length, crc, total = [], [], [], [], []
            for row in range(batch.num_rows):
                ids = encode(batch.column(1)[row].as_py()) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    source.append(row)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        cut, PIECES.format(id_type=id_type))


def _combinations(window: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fillings of a window by up to ``most`` pieces of one length and one piece of another."""
    times, length = np.divmod(np.arange(window, (most + 1) * window), window)
    full = (length > 0) & (times * length <= window)
    times, length = times[full], length[full]
    return times, length, window - times * length


def _repeat_counts(have: np.ndarray, times: np.ndarray, length: np.ndarray, rest: np.ndarray,
                   steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the lengths used match ``have``.

    Multiplicative updates keep every count non-negative and lower the squared error at each step.
    """
    size = len(have)

    def used(x):
        out = np.bincount(length, times * x, size) + np.bincount(rest, x, size)
        out[0] = 0  # a combination without a rest
        return out

    def spread(h):
        return times * h[length] + np.where(rest > 0, h[rest], 0)

    x = np.minimum(have[length] / times, np.where(rest > 0, have[rest], np.inf)) / 8
    goal = spread(have)
    for _ in range(steps):
        x *= goal / np.maximum(spread(used(x)), 1e-9)
    return x


def plan_windows(counts: dict[int, int], window: int, most: int = 8) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces share a window, from the number of pieces of each length.

    Returns rows ``(length, first_rank, per_window, repeats, first_window,
    offset)``: from ``first_rank`` on, pieces of that length go ``per_window`` to
    a window into ``repeats`` successive windows, starting at token ``offset``.
    The work depends on the number of lengths and not on the number of pieces.
    """
    have = np.zeros(window + 1, np.int64)
    for length, n in counts.items():
        have[length] = n
    placed = np.zeros(window + 1, np.int64)
    rows, windows = [], 0

    def use(pattern: list[tuple[int, int]], repeats: int) -> None:
        nonlocal windows
        offset = 0
        for length, per_window in pattern:
            rows.append((length, int(placed[length]), per_window, repeats, windows, offset))
            placed[length] += per_window * repeats
            have[length] -= per_window * repeats
            offset += length * per_window
        windows += repeats

    if have[window]:
        use([(window, 1)], int(have[window]))
    times, length, rest = _combinations(window, most)
    wanted = np.rint(_repeat_counts(have.astype(float), times, length, rest)).astype(int)
    for i in np.argsort(-wanted, kind="stable"):
        if wanted[i] == 0:
            break
        n, a, b = int(times[i]), int(length[i]), int(rest[i])
        pattern = [(a, n + 1)] if a == b else [(a, n), (b, 1)] if b else [(a, n)]
        if repeats := min(int(wanted[i]), *(int(have[x]) // k for x, k in pattern)):
            use(pattern, repeats)

    # What is left: the longest piece first, then the longest that still fits.
    left = np.flatnonzero(have).tolist()
    while left:
        pattern, space = [], window
        at = len(left)
        while space and at:
            at = min(at, int(np.searchsorted(left, space, "right"))) - 1
            if at < 0:
                break
            k = min(space // left[at], int(have[left[at]]))
            pattern.append((left[at], k))
            space -= k * left[at]
        use(pattern, min(int(have[x]) // k for x, k in pattern))
        left = [x for x in left if have[x]]
    return rows


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens with little padding.

    A document's tokens are those of its text and ``end_id``. Longer documents
    are cut into whole windows and a rest; each token lies in exactly one piece.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence; places have no gaps).

    The rests are packed by length. Shallow combinations that fill a window
    exactly are enumerated, and non-negative least squares fits their repeat
    counts to the histogram of lengths. The counts are rounded, and what is left
    is packed greedily. The plan needs only the histogram, which has at most
    ``window`` rows at any corpus size.

    A null or empty text is one piece with the end id. Ids may be null or repeat;
    each row is packed on its own. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, window, end_id, id_col, text_col), "token-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(plan_windows(counts, window) or np.zeros((0, 6)), np.int64)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    ranked = rank_within(pieces, ["length"], ["doc_id", "start", "ids_crc32"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, per_window, _, window_id, offset = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            turn, slot = np.divmod(rank - first, np.maximum(per_window, 1))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(window_id + turn), pa.array(offset + slot * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    names = pieces.columns
    schema = PIECES.format(id_type=pieces.schema["doc_id"].dataType.simpleString())
    return ranked.select(*names, F.col("rank").cast("long")).mapInArrow(place, f"{schema}, sequence_id long, offset long")
