"""Mixing of sources to target weights by fitting subset sums."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import WORD, rank_within, stored, text_or_empty

#: Words of the budget that the subset sum fits exactly; the rest is filled in proportion.
EXACT_WORDS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """Each source's share of the words, from rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn. Targets
    add up to the words of all sources and stop at ``most_repeats`` times the
    source's own. What a source cannot take goes to the others by weight. The
    window functions run over one row per source.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    cap = F.lit(float(most_repeats)) * F.col("source_size")
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    weighed = sizes.select(
        "*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"), cap.alias("cap"))
    # Sources reach their cap in the order of cap per weight, as the words per unit of weight rise.
    filled = weighed.withColumn("room", F.col("cap") / F.col("weight")).select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("capped"),
        F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"),
    )
    level = (F.col("total") - F.col("capped")) / F.col("open_weight")
    first_open = F.min(F.when(level <= F.col("room"), F.struct("room", level.alias("level")))).over(everything)
    return filled.select("source", "source_size", F.least("cap", F.col("weight") * first_open["level"]).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``.

    Every length first gives its share, rounded down. Longer documents first, the
    remainder is filled until ``exact_words`` or the longest document are left. A
    bounded knapsack over the remaining documents then finds the reachable sum
    nearest below what is left.
    """
    total = int((lengths * counts).sum())
    budget = min(budget, total)
    taken = (counts * (budget / max(total, 1))).astype(np.int64)
    left = max(0, budget - int((taken * lengths).sum()))
    for i in np.argsort(-lengths, kind="stable"):
        if left <= exact_words:
            break
        more = min(int(counts[i] - taken[i]), max(0, left - exact_words) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    last = np.full(left + 1, -1)
    items: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        free, step = int(counts[i] - taken[i]), 1
        while free and not reached[left]:  # 1, 2, 4, ... documents of a length at once
            n = min(step, free)
            width = n * int(lengths[i])
            if width > left:
                break
            new = np.flatnonzero(reached[:-width] & ~reached[width:]) + width
            last[new] = len(items)
            reached[new] = True
            items.append((i, n))
            free, step = free - n, 2 * step
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = items[last[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", row_col: str | None = None) -> DataFrame:
    """How often each document enters a mix whose sources have given weights.

    Returns one row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words due to its source), ``copies`` and ``taken`` (words the mix
    takes, ``copies`` times ``size``). See ``source_targets`` for the targets.

    A source gives all its documents as often as they fit into its target. The
    remaining words are fitted by subset sums over the number of documents of
    each length. Which documents of a length are taken depends on the seed and
    their ids alone, so reruns agree.

    ``row_col`` names a column that the result keeps, to tell rows apart whose ids
    are missing or repeated. It has no part in the choice.

    Documents without words are never taken. Documents without a source form
    a source of their own, and an empty table gives an empty result.
    """
    kept = [row_col] if row_col else []
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
            # A key without nulls: what follows the mark is the source itself.
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key"),
            F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"), *kept,
        ),
        "document-sizes",
    )
    counts = sized.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(
        source_targets(sizes.select("source", "source_size"), weights, most_repeats)
        .withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
        .drop("source"),
        "source-targets",
    )

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        """How many copies to take of each length, spread over its documents."""
        length, n = group["size"].to_numpy(), group["n"].to_numpy()
        whole, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        every = int((target + 1e-6) // whole)
        taken, left = every * n, round(target - every * whole)
        for _ in range(every, most_repeats):  # a second time only for what single copies cannot fill
            more = fit_budget(length, n, left)
            taken, left = taken + more, left - int((more * length).sum())
        return group.assign(copies=taken)[["key", "size", "n", "copies"]]

    chosen = stored(
        counts.where("size > 0").join(targets, "key").select("key", "size", "n", "source_size", "target")
        .groupBy("key").applyInPandas(choose, "key string, size long, n long, copies long"),
        "chosen-lengths",
    )
    ranked = rank_within(sized.select("doc_id", "key", "size", "draw", *kept), ["key", "size"], ["draw", "doc_id"])
    share = F.expr("copies div n") + (F.col("rank") < F.expr("copies % n")).cast("long")
    copies = F.coalesce(share, F.lit(0).cast("long"))
    return (
        ranked.join(chosen, ["key", "size"], "left").join(targets, "key")
        .select("doc_id", "size", "source_size", "target", copies.alias("copies"), *kept)
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
