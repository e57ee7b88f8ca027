"""Exact nearest neighbours of all rows in a space of a few numeric features.

Rows at one place (equal features) are one point with the few ids that can ever be
shown, so many copies cost no more than one. Space is cut into boxes of some thousand
points. Each point first looks for neighbours in its own box; the distance it finds
there tells which other boxes may hold nearer ones, and only those are asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Points in a box, about, and points whose places decide on the cuts. Neither changes a result.
BOX_POINTS = 4_000
SAMPLE = 200_000
NEAR = "array<struct<distance:double,id:string>>"


def cut_space(points: np.ndarray, most: int, numbers: Iterator[int] | None = None):
    """Halve space at medians until no box has over ``most`` points: ``(axis, value, below, above)`` or a box's number."""
    numbers = count() if numbers is None else numbers
    width = np.ptp(points, axis=0) if len(points) else np.zeros(1)
    axis = int(width.argmax())
    if len(points) <= most or width[axis] == 0:
        return next(numbers)
    values = points[:, axis]
    value = min(np.median(values), values[values < values.max()].max())
    below = values <= value
    return axis, float(value), cut_space(points[below], most, numbers), cut_space(points[~below], most, numbers)


def boxes_within(cuts, points: np.ndarray, reach: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Boxes and the indexes of the points that come within ``reach`` of them; a reach of 0 gives each point its own box."""
    rows = np.arange(len(points)) if rows is None else rows
    if not len(rows):
        return
    if isinstance(cuts, int):
        yield cuts, rows
        return
    axis, value, below, above = cuts
    yield from boxes_within(below, points, reach, rows[points[rows, axis] - reach[rows] <= value])
    yield from boxes_within(above, points, reach, rows[points[rows, axis] + reach[rows] > value])


def _closest(asked: np.ndarray, points: np.ndarray, ids: list, k: int) -> Iterator[list[tuple[float, str]]]:
    """The ``k`` nearest ids of every asked place, by distance and id."""
    step = max(1, 4_000_000 // len(points))
    for first in range(0, len(asked), step):
        part = asked[first:first + step]
        distance = np.sqrt(sum((part[:, None, axis] - points[None, :, axis]) ** 2 for axis in range(points.shape[1])))
        limit = np.partition(distance, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1]
        for row, most in zip(distance, limit):
            yield sorted((float(row[i]), id) for i in np.flatnonzero(row <= most) for id in ids[i])[:k]


def nearest(rows: DataFrame, id: str, features: list[str], k: int) -> DataFrame:
    """``id, rank, neighbour, distance``: the ``k`` other rows nearest to each, ties by id.

    ``id`` is a unique string; rows with a NULL id or feature take no part. With fewer
    than ``k`` others, all of them are returned.
    """
    spark = rows.sparkSession
    placed = rows.select(F.col(id).alias("id"), F.array(*[F.col(c).cast("double") for c in features]).alias("at")).where(
        F.col("id").isNotNull() & ~F.exists("at", lambda x: x.isNull()))
    # One more than k, since a row may find itself.
    first = F.row_number().over(Window.partitionBy("at").orderBy("id"))
    points = (placed.withColumn("first", first).where(F.col("first") <= k + 1)
              .groupBy("at").agg(F.sort_array(F.collect_list("id")).alias("ids"))).checkpoint()
    total = points.count()
    every = -(-total // SAMPLE) or 1
    sample = points.where(F.pmod(F.xxhash64("at"), F.lit(every)) == 0).select("at").toPandas()["at"]
    cuts = spark.sparkContext.broadcast(cut_space(
        np.array(sample.tolist()).reshape(-1, len(features)), max(16, BOX_POINTS // every)))

    @F.pandas_udf("int")
    def box(at: pd.Series) -> pd.Series:
        places, out = np.stack(at), np.zeros(len(at), int)
        for number, inside in boxes_within(cuts.value, places, np.zeros(len(at))):
            out[inside] = number
        return pd.Series(out)

    @F.pandas_udf("array<int>")
    def others(own: pd.Series, at: pd.Series, reach: pd.Series) -> pd.Series:
        out = [[] for _ in own]
        # A little more than the distance, so that rounding hides no box.
        for number, near in boxes_within(cuts.value, np.stack(at), reach.to_numpy() * (1 + 1e-9) + 1e-12):
            for i in near:
                if own.iloc[i] != number:
                    out[i].append(number)
        return pd.Series(out)

    def ask(asked: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or points.empty:
            return pd.DataFrame({"box": [], "at": [], "near": []}, dtype=object)
        found = _closest(np.stack(asked["at"]), np.stack(points["at"]), points["ids"].tolist(), k + 1)
        return pd.DataFrame({"box": asked["box"], "at": asked["at"],
                             "near": [[{"distance": d, "id": i} for d, i in near] for near in found]})

    schema = f"box int, at array<double>, near {NEAR}"
    boxed = points.withColumn("box", box("at"))
    own = boxed.groupBy("box").applyInPandas(lambda group: ask(group, group), schema).checkpoint()
    reach = F.when(F.size("near") > k, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
    asked = own.select(F.explode(others("box", "at", reach)).alias("box"), "at")
    more = asked.groupBy("box").cogroup(boxed.groupBy("box")).applyInPandas(ask, schema)
    best = own.unionByName(more).groupBy("at").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
    found = placed.join(best, "at").select("id", F.posexplode(F.slice(
        F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)).alias("rank", "near"))
    return found.select(F.col("id").alias(id), (F.col("rank") + 1).alias("rank"),
                        F.col("near.id").alias("neighbour"), F.col("near.distance").alias("distance"))
