"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Equal parts of a fingerprint. Those at most 3 bits apart agree in at least two of five parts.
PARTS = 5
#: Fingerprints of a bucket that one task compares with as many others; larger buckets are cut into blocks.
BLOCK_ROWS = 20_000
#: Nodes of the index have up to this many children.
FANOUT = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    A bit is 1 if it is set in over half of the shingles' hashes. A-Z count as lower case.
    """
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    hashed, k = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter((hashed(s, HASH_SEED) for s in shingles), "<u8", len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the order of Gray codes, in which neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes of one level: what all their members share, less what their parent's members share."""

    def __init__(self, first: np.ndarray, ones: np.ndarray, some: np.ndarray, last: np.ndarray):
        self.first, self.last = first, last  # children in the level below; last member of the node
        self.pattern, self.mask = ones, ~(ones ^ some)
        self.own = self.mask


def _index(values: np.ndarray, bucket: np.ndarray) -> list[_Level]:
    """Levels from the leaves up. ``values`` are in Gray order within each bucket."""
    levels, ones, some, member = [], values, values, np.arange(len(values)) + 1
    while True:
        begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        place = np.arange(len(bucket)) - np.repeat(begins, np.diff(np.r_[begins, len(bucket)]))
        first = np.flatnonzero(place % FANOUT == 0)
        ones, some = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(some, first)
        ends = np.r_[first[1:], len(bucket)]
        member = member[ends - 1]
        levels.append(_Level(np.r_[first, len(bucket)], ones, some, member))
        if len(levels) > 1:  # upper nodes take over the bits that all their children share
            levels[-2].own = levels[-2].mask & ~np.repeat(levels[-1].mask, np.diff(levels[-1].first))
        if len(first) == len(begins):
            return levels
        bucket = bucket[first]


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members the smallest label of their groups."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label[:] = label[label]


def link_buckets(values: np.ndarray, bucket: np.ndarray, max_distance: int = MAX_DISTANCE,
                 pairs_at_once: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of a bucket that are at most ``max_distance`` bits apart.

    Returns values and the representative that each is connected to. There is at
    most one link per value, however many pairs lie near each other.
    """
    order = np.lexsort((gray_rank(values), bucket))
    values, bucket = values[order], bucket[order]
    levels = _index(values, bucket)
    label = np.arange(len(values))
    begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    size = np.diff(np.r_[begins, len(bucket)])
    root = np.repeat(np.arange(len(begins)), size)
    work = np.cumsum(np.repeat(size, size))
    cuts = np.r_[np.unique(np.searchsorted(work, np.arange(0, work[-1], pairs_at_once))), len(work)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        query = np.arange(low, high)
        node, apart = root[query], np.zeros(len(query), np.uint8)
        for level in reversed(levels):
            apart = apart + np.bitwise_count((values[query] ^ level.pattern[node]) & level.own[node])
            near = (apart <= max_distance) & (level.last[node] > query + 1)  # a whole group is left out at once
            query, node, apart = query[near], node[near], apart[near]
            shared = level.mask[node] if level is levels[0] else None
            first, n = level.first[node], level.first[node + 1] - level.first[node]
            into = np.repeat(np.arange(len(node)), n)
            node = np.arange(len(into)) - np.repeat(np.cumsum(n) - n, n) + first[into]
            query, apart = query[into], apart[into]
        apart = apart + np.bitwise_count((values[query] ^ values[node]) & ~shared[into])
        near = (apart <= max_distance) & (node > query)
        _join_labels(label, query[near], node[near])
    linked = np.flatnonzero(label != np.arange(len(label)))
    return values[linked], values[label[linked]]


def _part_masks(parts: int, max_distance: int) -> list[int]:
    """Bit masks such that near fingerprints agree under one of them at least."""
    edges = np.linspace(0, 64, parts + 1).astype(int).tolist()
    part = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(part, parts - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, parts: int = PARTS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fp``) near each other.

    Fingerprints meet in a bucket where they agree in ``parts - max_distance``
    parts, and each task searches its buckets with a Gray-order index. A bucket
    above ``block_rows`` is cut into blocks, and every two of them meet in a task.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(_part_masks(parts, max_distance))])
    dealt = prints.select("fp", F.explode(keys).alias("bucket"))
    large = stored(
        dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
        .select("bucket", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")),
        "large-buckets",
    )
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    cells = F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("bucket", F.least(block, other), F.greatest(block, other))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(fp: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
            a, b = link_buckets(fp.view(np.uint64), bucket, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        fp, bucket = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            fp, bucket = np.r_[fp, batch.column(0).to_numpy()], np.r_[bucket, batch.column(1).to_numpy()]
            if len(fp) and (whole := int(np.searchsorted(bucket, bucket[-1]))) >= 50_000:
                yield links(fp[:whole], bucket[:whole])
                fp, bucket = fp[whole:], bucket[whole:]
        if len(fp):
            yield links(fp, bucket)

    return (
        dealt.join(large, "bucket", "left").select("fp", F.explode(cells).alias("bucket"))
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over fingerprints at
    most ``max_distance`` bits apart.

    Null texts and texts without words have fingerprint 0 and are linked like any
    other. Texts shorter than a shingle are one shingle. Documents without an id
    join groups too, but name none; a group of such documents alone has a null
    ``component_id``. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    hashed = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(hash_texts, f"doc_id {id_type}, fp long"),
        "fingerprints",
    )
    distinct = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = stored(rooted.join(smallest, "root").select("fp", "component_id"), "fingerprint-groups")
    return hashed.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
