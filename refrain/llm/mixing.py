"""Mix the sources of a corpus to target weights, in exact quotas per output shard.

The documents of every source fall into blocks by a seeded hash, and the blocks are put
in a random order. A source's quota is the stretch of that order, run through again
where the mix repeats documents, that fills its target; smaller blocks fill the last gap. A splitting
tree then halves the range of output shards again and again and draws each half's share
of every source's quota from the multivariate hypergeometric distribution, so every
shard gets a random but exactly accounted mixture. A shard takes the next blocks of each
source, disjoint from all other shards', and shuffles its documents locally.

The driver handles one number per source and block (sources x ``BLOCKS`` at most), never
documents. One seed gives the same mix on every run and cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = 1024
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
# Relative weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
# Words in the mix, as a share of all words, and the most that a source may repeat.
SHARE = 1.5
REPEATS = 2


def cyclic_weights(sources: list[str | None]) -> list[float]:
    return [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))]


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float = REPEATS) -> np.ndarray:
    """Share ``total`` by weight; what a source cannot take (``repeats`` times its size) goes to the others."""
    limit, out = repeats * sizes.astype(float), np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        share = max(0.0, total - out[~free].sum()) * weights / weights[free].sum()
        full = free & (share > limit)
        if not full.any():
            out[free] = share[free]
            break
        out[full] = limit[full]
        free &= ~full
    return out


def split(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Quotas per shard and source whose columns add up to ``quotas``, from a splitting tree."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split(part, left, rng), split(quotas - part, shards - left, rng)])


def _draws(sizes: np.ndarray, order: np.ndarray, target: float) -> np.ndarray:
    """The blocks of ``order`` to take: all up to the target, then those that still fit into the gap."""
    words = np.cumsum(sizes[order])
    whole = int(np.searchsorted(words, target, side="right"))
    gap, taken = target - (words[whole - 1] if whole else 0), list(order[:whole])
    rest = list(order[whole:])
    for block in order[whole:]:
        if sizes[block] <= gap:
            gap -= sizes[block]
            taken.append(block)
            rest.remove(block)
    least = min(rest, key=lambda b: sizes[b], default=None)
    if least is not None and sizes[least] - gap < gap:
        taken.append(least)
    return np.array(taken, np.int64)


def _plan(blocks: pd.DataFrame, weigh: Callable, share: float, shards: int, seed: int) -> pd.DataFrame:
    """For every source and block: the source's size and target, and the shard of each copy taken."""
    rng = np.random.default_rng(seed)
    names = sorted(set(blocks["source"].dropna())) + [None] * int(blocks["source"].isna().any())
    groups = [blocks[blocks["source"].isna() if n is None else blocks["source"] == n].sort_values("block")
              for n in names]
    sizes = np.array([g["size"].sum() for g in groups])
    goal = targets(sizes, np.array(weigh(names), float), share * sizes.sum())
    orders, quotas = [], []
    for group, target in zip(groups, goal):
        order = _draws(group["size"].to_numpy(), np.tile(rng.permutation(len(group)), REPEATS), target)
        quotas.append(len(order))
        orders.append(order)
    ends = np.cumsum(split(np.array(quotas), shards, rng), axis=0)
    out = []
    for s, (group, order) in enumerate(zip(groups, orders)):
        copies = [[] for _ in range(len(group))]
        for draw, shard in enumerate(np.searchsorted(ends[:, s], np.arange(quotas[s]), side="right")):
            copies[order[draw]].append(int(shard))
        out += [(names[s], int(b), int(sizes[s]), float(goal[s]), c) for b, c in zip(group["block"], copies)]
    return pd.DataFrame(out, columns=["source", "block", "source_size", "target", "shards"])


def assign(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
           weigh: Callable[[list], list] = cyclic_weights, share: float = SHARE,
           shards: int | None = None, seed: int = SEED) -> DataFrame:
    """``document`` (the input row), ``size`` in words, ``source_size, target`` and ``shards``.

    ``shards`` holds the output shard of every copy the mix takes of the row: none, one
    or two. A NULL text has size 0. Rows with a NULL source are a source of their own,
    after all others. Repeated rows are taken alike.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key: Column = F.coalesce(F.col(id).cast("string"), F.col(text))
    rows = docs.select(
        F.struct("*").alias("document"), F.col(source).cast("string").alias("source"),
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("size")).toPandas()
    schema = "to_source string, to_block int, source_size long, target double, shards array<int>"
    if blocks.empty:
        plan = spark.createDataFrame([], schema)
    else:
        plan = spark.createDataFrame(
            list(_plan(blocks, weigh, share, shards, seed).itertuples(index=False, name=None)), schema)
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("to_source")) & (F.col("block") == F.col("to_block")))
            .select("document", "size", "source_size", "target", "shards"))


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
        weigh: Callable[[list], list] = cyclic_weights, share: float = SHARE,
        shards: int | None = None, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every copy taken, one partition per output shard, each in random order."""
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taken = assign(docs, id, source, text, weigh, share, shards, seed).select(
        "document", F.posexplode("shards").alias("copy", "shard"))
    place = F.xxhash64(F.col(f"document.{id}"), F.col("copy"), F.lit(seed))
    return (taken.repartitionById(shards, F.col("shard")).sortWithinPartitions(place)
            .select("document.*"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's target."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "source", "text")
    return assign(docs).select("document.doc_id", "size", "source_size", "target",
                               (F.col("size") * F.size("shards")).alias("taken"))
