"""Ordered results: keep-first/keep-last, top-k and global ranks.

Spark rows carry no order, so every operator here takes the ordering columns
explicitly and breaks ties with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The row with the largest ``order_by`` per key (a later feed line wins).

    One aggregation with ``max(struct(order, row))``: map-side partial
    aggregation keeps one candidate per key and task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(F.col(order_by).alias("_order"), F.struct(*others).alias("_row"))
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_best"))
        .select(*keys, "_best._row.*")
        .select(*df.columns)
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` per key."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(F.col(order_by).alias("_order"), F.struct(*others).alias("_row"))
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_best"))
        .select(*keys, "_best._row.*")
        .select(*df.columns)
    )


def top_ranked(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n.

    The limit runs first (a distributed top-k), so the numbering window only
    ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..N by ``order`` (a total order) without one big task.

    The rows are range-partitioned and sorted, checkpointed so that partition
    contents are fixed, and counted per partition. Each row's rank is its
    position inside its partition plus the sizes of all earlier partitions.
    Only one count per partition meets in a small broadcast table.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    numbered = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).na.fill(0, ["_offset"])
    in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + in_part + 1).cast("int"))
        .drop("_part", "_mono", "_offset")
    )
