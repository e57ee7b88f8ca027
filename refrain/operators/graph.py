"""Graph algorithms over edge DataFrames ``(src, dst, w)``.

Both algorithms iterate with joins and aggregations over node and edge
tables, checkpointing between steps so the lineage stays short and a lost
executor only recomputes one step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85
# Node sets up to this size square the dense n x n update map; larger ones
# iterate over the sparse edges.
DENSE_MAX_NODES = 500
# The extra coordinate of the affine update (not a valid country code).
ONE = "\u0000one"


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("code")).union(
        edges.select(F.col("dst").alias("code"))).distinct()


def _shares(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(src, dst, share = w / out-weight) for nodes with out-weight, and dangling flags."""
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    moving = (
        edges.join(out_weight, "src").where(F.col("out_w") > 0)
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    )
    weighted = out_weight.where(F.col("out_w") > 0).select(F.col("src").alias("code"))
    flags = nodes.join(weighted.withColumn("_out", F.lit(True)), "code", "left") \
        .select("code", F.col("_out").isNull().alias("dangling"))
    return moving, flags


def stationary_scores(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank-style stationary scores of a weighted directed graph; they sum to 1.

    p(b) = (1 - d)/N + d * (sum_a p(a) w(a,b)/W(a) + sum_{W(a)=0} p(a)/N).
    The update is the affine map p -> A p + c. For node sets up to
    ``DENSE_MAX_NODES`` (countries, say) the map, written as one matrix with
    an extra coordinate, is squared repeatedly as a distributed matrix
    product: eight squarings apply it 256 times, which leaves an error below
    d^256 (about 1e-18). Larger graphs use sparse power iteration instead.
    """
    spark = edges.sparkSession
    edges = edges.checkpoint()
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "code string, prestige double")
    moving, flags = _shares(edges, nodes)
    flags = flags.checkpoint()
    if n > DENSE_MAX_NODES:
        return _power_iteration(moving.checkpoint(), flags, n, damping)
    # T = [[A, c], [0, 1]] acting on (p, 1): squaring T applies the update
    # twice, so one distributed matrix product per step carries both A^2 and
    # the accumulated offset A c + c. ONE is the extra coordinate.
    spread = flags.where(F.col("dangling")).select(F.col("code").alias("j"))
    targets = nodes.select(F.col("code").alias("i"))
    entries = moving.select(F.col("dst").alias("i"), F.col("src").alias("j"),
                            (F.lit(damping) * F.col("share")).alias("a"))
    if spread.limit(1).count():
        uniform = targets.join(spread, how="inner", on=F.lit(True)).select(
            "i", "j", F.lit(damping / n).alias("a"))
        entries = entries.unionByName(uniform)
    offset = targets.select("i", F.lit(ONE).alias("j"), F.lit((1 - damping) / n).alias("a"))
    fixed = spark.createDataFrame([(ONE, ONE, 1.0)], "i string, j string, a double")
    matrix = entries.unionByName(offset).unionByName(fixed) \
        .groupBy("i", "j").agg(F.sum("a").alias("a")).checkpoint()
    steps = max(1, math.ceil(math.log2(math.log(1e-17) / math.log(damping))))
    for _ in range(steps):
        left = matrix.select("i", F.col("j").alias("k"), F.col("a").alias("x"))
        # At most (DENSE_MAX_NODES + 1)^2 entries: the right factor is broadcast.
        right = F.broadcast(matrix.select(F.col("i").alias("k"), "j", F.col("a").alias("y")))
        matrix = left.join(right, "k").groupBy("i", "j").agg(
            F.sum(F.col("x") * F.col("y")).alias("a")).checkpoint()
    start = nodes.select(F.col("code").alias("j"), F.lit(1.0 / n).alias("p")).unionByName(
        spark.createDataFrame([(ONE, 1.0)], "j string, p double"))
    scores = matrix.where(F.col("i") != ONE).join(F.broadcast(start), "j") \
        .groupBy("i").agg(F.sum(F.col("a") * F.col("p")).alias("prestige"))
    return scores.select(F.col("i").alias("code"), "prestige")


def _power_iteration(moving: DataFrame, flags: DataFrame, n: int, damping: float,
                     tolerance: float = 1e-10, max_steps: int = 300) -> DataFrame:
    """Sparse power iteration, checkpointed every step, until the largest relative change is small."""
    scores = flags.select("code", "dangling", F.lit(1.0 / n).alias("p")).checkpoint()
    for _ in range(max_steps):
        idle = scores.where(F.col("dangling")).agg(F.sum("p")).first()[0] or 0.0
        flow = moving.join(scores.select(F.col("code").alias("src"), "p"), "src") \
            .groupBy(F.col("dst").alias("code")).agg(F.sum(F.col("p") * F.col("share")).alias("inflow"))
        current = (
            scores.join(flow, "code", "left")
            .select("code", "dangling", F.col("p").alias("_old"),
                    (F.lit((1 - damping) / n)
                     + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(idle / n))).alias("p"))
            .checkpoint()
        )
        change = current.agg(F.max(F.abs(F.col("p") - F.col("_old")) / F.col("p"))).first()[0]
        scores = current.drop("_old")
        if change is not None and change < tolerance:
            break
    return scores.select("code", F.col("p").alias("prestige"))


def mutual_top_k_components(edges: DataFrame, k: int = 3) -> DataFrame:
    """Connected components of mutual top-``k`` favourite links, two members or more.

    Favourites of ``a``: the ``k`` destinations with the largest positive
    weight, ties by code. ``a`` and ``b`` are linked when each is a favourite
    of the other. Components are found by min-label propagation over the
    links; ``bloc`` is the smallest member code and ``size`` the member count.
    """
    rank = F.row_number().over(Window.partitionBy("src").orderBy(F.col("w").desc(), F.col("dst").asc()))
    favourites = edges.where(F.col("w") > 0).withColumn("_r", rank).where(F.col("_r") <= k) \
        .select("src", "dst")
    back = favourites.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    links = favourites.join(back, ["src", "dst"], "inner").checkpoint()
    labels = links.select(F.col("src").alias("code")).distinct() \
        .withColumn("bloc", F.col("code")).checkpoint()
    while True:
        proposals = links.join(labels.select(F.col("code").alias("src"), F.col("bloc").alias("_l")), "src") \
            .groupBy(F.col("dst").alias("code")).agg(F.min("_l").alias("_l"))
        updated = labels.join(proposals, "code", "left").select(
            "code", F.least("bloc", F.coalesce("_l", "bloc")).alias("bloc"),
            (F.coalesce("_l", "bloc") < F.col("bloc")).alias("_changed")).checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    size = F.count(F.lit(1)).over(Window.partitionBy("bloc"))
    return labels.withColumn("size", size).where(F.col("size") >= 2).select("code", "bloc", "size")
