"""Exact Jaccard self-join of documents on word shingles, through a token-group matrix.

Two documents link when ``100 * common shingles >= percent * all their shingles``.
Documents with equal shingle sets form one class, and only classes are compared.

1. In any common order of shingles, linked sets share at least ``m`` of the first
   ``n - ceil(n * percent / 100) + m`` shingles of the smaller set, ``m`` being a part of
   its size. Shingles that many documents share come last in that order. Only classes
   that share enough of these first shingles with others stay in play.
2. Similar classes form groups of bounded size. The token-group matrix holds the union
   of each group's first shingles. It bounds what a class of another group can share with
   any member, and the class visits only groups that the bound lets through.
3. One task compares a group's members with each other and with a bounded number of
   visitors. It applies the same bound again, with whole sets and smaller groups.
4. Links found by all tasks give the final components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.llm.components import components
from refrain.llm.tables import saved
from refrain.llm.words import Block, blocks, grams, mix, words

SHINGLE_WORDS = 5
PERCENT = 75
# At most this many widely shared shingles are moved to the end of the common order.
# The choice changes only how many comparisons are made, never which links are found.
COMMON_SHINGLES = 1 << 20
# A shingle counts as widely shared when this many different texts of one block hold it.
COMMON_IN_BLOCK = 3
# Of every hundred shingles of a set, how many of the first ones a linked set must share.
SHARED_PERCENT = 15
# How often classes out of play are taken away before groups are formed.
PRUNINGS = 2
# Shingles of the members of a group, and of the visitors in one task.
GROUP_SHINGLES = 200_000
# At most this many groups stand in one row of the token-group matrix.
ROW_GROUPS = 1024
# Classes in the smaller groups within a task.
CLOSE_CLASSES = 16


def shingle_sets(block: Block) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a block (ASCII letters in lower case)."""
    found = words(block, lower=True)
    hashes, at = grams(found, SHINGLE_WORDS)
    edges = np.searchsorted(found.doc[at], np.arange(len(block) + 1))
    counts = np.bincount(found.doc, minlength=len(block))
    first = np.concatenate([[0], np.cumsum(counts)])
    sets = []
    for i, n in enumerate(counts):
        if 0 < n < SHINGLE_WORDS:  # too short for a shingle: the whole sequence stands as one
            own = found.hashes[first[i]:first[i + 1]] * mix(np.arange(n, dtype=np.uint64) + np.uint64(7 * n))
            sets.append(mix(own.sum(keepdims=True)))
        else:
            sets.append(np.unique(hashes[edges[i]:edges[i + 1]]))
    return sets


def _class(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a shingle set; None for the empty set."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _classes(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, class`` per document; a block's first row also lists its widely shared shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets = shingle_sets(block)
                names = [_class(s) for s in sets]
                different = list({name: s for name, s in zip(names, sets) if name is not None}.values())
                values, times = np.unique(np.concatenate(different or [np.zeros(0, np.uint64)]), return_counts=True)
                common = values[times >= COMMON_IN_BLOCK].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, len(block)),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()),
                     pa.array([common] + [None] * (len(block) - 1), pa.list_(pa.int64()))],
                    ["id", "n_shingles", "class", "common"])
    return docs.mapInArrow(run, "id long, n_shingles long, class long, common array<long>")


def _prefixes(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """``shingle, class``: the first shingles of every class, widely shared ones last."""
    late = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = late.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                firsts: dict[int, np.ndarray] = {}
                for shingles in shingle_sets(block):
                    name = _class(shingles)
                    if name is None or name in firsts:
                        continue
                    n = len(shingles)
                    length = n - -(-n * percent // 100) + -(-n * SHARED_PERCENT // 100)
                    held = np.isin(shingles, last, assume_unique=True)
                    firsts[name] = np.concatenate([shingles[~held], shingles[held]])[:length]
                if firsts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(list(firsts.values())).view(np.int64)),
                         pa.array(np.repeat(np.array(list(firsts), np.int64), [len(f) for f in firsts.values()]))],
                        ["shingle", "class"])
    return docs.mapInArrow(run, "shingle long, class long")


def _compare(pair: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Exact links among a group's members and between them and visitors.

    Returns per class the first class it is connected with and how many
    documents of other classes it links to.
    """
    sets, seen = [], set()
    for i, shingles in enumerate(s for block in blocks(pa.array(pair["text"], pa.string()))
                                 for s in shingle_sets(block)):
        # One id may stand for several texts: take the one that the class is named after, once.
        if _class(shingles) == pair["class"].iloc[i] and pair["class"].iloc[i] not in seen:
            seen.add(pair["class"].iloc[i])
            sets.append((int(shingles[0]), i, shingles))
    sets.sort(key=lambda s: s[:2])  # similar sets often share their least shingle
    names, copies, guest = (pair[c].to_numpy()[[i for _, i, _ in sets]] for c in ("class", "copies", "guest"))
    alone = pair["part"].iloc[0] > 0  # only the first part of a group's visitors meets members that meet each other
    sets = [shingles for _, _, shingles in sets]
    if not sets:
        return pd.DataFrame({"a": [], "b": [], "n_links": []})
    sizes = np.array([len(s) for s in sets])
    universe, flat = np.unique(np.concatenate(sets), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    begins = range(0, len(sets), CLOSE_CLASSES)
    unions = [np.unique(flat[edges[g]:edges[min(g + CLOSE_CLASSES, len(sets))]]) for g in begins]
    matrix = np.concatenate(unions)
    holders = np.repeat(np.arange(len(unions)), [len(u) for u in unions])[np.argsort(matrix, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(matrix, minlength=len(universe)))])
    top, linked = np.arange(len(sets)), np.zeros(len(sets), np.int64)

    def find(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    query = np.zeros(len(universe), np.int64)
    for q in range(len(sets)):
        own = flat[edges[q]:edges[q + 1]]
        query[own] = 1
        held = first[own + 1] - first[own]
        places = np.repeat(first[own + 1] - np.cumsum(held), held) + np.arange(held.sum())
        bound = np.bincount(holders[places], minlength=len(unions))
        for group in np.flatnonzero(100 * bound >= percent * sizes[q]):
            low = max(q + 1, group * CLOSE_CLASSES)
            high = min((group + 1) * CLOSE_CLASSES, len(sets))
            if low >= high:
                continue
            both = np.add.reduceat(query[flat[edges[low]:edges[high]]], edges[low:high] - edges[low])
            hits = low + np.flatnonzero(100 * both >= percent * (sizes[q] + sizes[low:high] - both))
            for m in hits:
                if guest[m] and guest[q] or alone and not (guest[m] or guest[q]):
                    continue  # this pair meets in another task
                linked[q] += copies[m]
                linked[m] += copies[q]
                top[max(find(q), find(m))] = min(find(q), find(m))
        query[own] = 0
    found = linked > 0
    return pd.DataFrame({"a": names[found], "b": names[[find(i) for i in np.flatnonzero(found)]],
                         "n_links": linked[found]})


def _groups(classes: DataFrame, held: DataFrame) -> DataFrame:
    """The classes in play with their group.

    The least shingle of all classes that a class shares a shingle with chooses its group,
    so similar classes mostly meet in one; where too many do, they spread over several.
    """
    room = F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int")
    own = held.groupBy("class").agg(F.min("shingle").alias("lead"))
    shared = held.join(own, "class").groupBy("shingle").agg(F.min("lead").alias("lead"))
    led = saved(classes.join(held.join(shared, "shingle").groupBy("class").agg(F.min("lead").alias("lead")), "class"),
                "led")
    n_groups = led.agg(room).first()[0] or 1
    leads = saved(led.groupBy("lead").agg(room.alias("spread")), "leads")
    place = F.hash("lead", F.pmod(F.hash("class"), "spread"))
    return saved(led.join(leads, "lead").withColumn("group", F.pmod(place, F.lit(n_groups))).drop("lead", "spread"),
                 "groups")


def _visits(tokens: DataFrame, enough: Column) -> DataFrame:
    """``class, group, n_shingles``: each class with the groups before its own that it has enough in common with.

    A row of the matrix lists groups that hold a shingle. Most shingles of a class are held
    by the same groups, so they are counted per list before the lists are taken apart.
    """
    matrix = (tokens.groupBy("shingle", F.expr(f"`group` div {ROW_GROUPS}").alias("row"))
              .agg(F.sort_array(F.collect_set("group")).alias("hosts")).drop("row"))
    return (tokens.join(matrix, "shingle").where("hosts[0] < `group`")
            .groupBy("class", "group", "n_shingles", "hosts").count()
            .select("class", "n_shingles", "count", F.expr("explode(filter(hosts, h -> h < `group`))").alias("group"))
            .groupBy("class", "group", "n_shingles").agg(F.sum("count").alias("common"))
            .where(F.col("common") >= enough).drop("common"))


def _tasks(texts: DataFrame, groups: DataFrame, held: DataFrame, enough: Column) -> DataFrame:
    """Texts dealt to the comparisons: members to their group, visitors where the matrix lets them in."""
    tokens = saved(held.join(groups.select("class", "group", "n_shingles"), "class"), "tokens")
    visits = saved(_visits(tokens, enough), "visits")
    parts = saved(visits.groupBy("group").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts")),
                  "parts")
    members = groups.join(parts, "group", "left").select(
        "class", "id", "copies", "group", F.lit(False).alias("guest"),
        F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    guests = (visits.join(parts, "group").join(groups.select("class", "id", "copies"), "class")
              .select("class", "id", "copies", "group", F.lit(True).alias("guest"),
                      F.pmod(F.hash("class"), "parts").alias("part")))
    return texts.join(members.unionByName(guests), "id")


def link_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id, n_links``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; ``n_links`` counts the documents it links with directly.
    A text without words (NULL and empty texts too) has no shingles, links with
    nothing and stands alone. Repeated rows are equal documents. A row without
    an id is returned, but takes no part: its component is NULL.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows = saved(_classes(texts), "classes")
    common = (rows.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
              .orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES))
    late = np.sort(common.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))
    classes = saved(rows.where("id IS NOT NULL AND class IS NOT NULL").groupBy("class").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")), "class-ids")

    same = Window.partitionBy("shingle")
    held = saved(_prefixes(texts.where("id IS NOT NULL"), late, percent)
                 .withColumn("least", F.min("class").over(same)).withColumn("greatest", F.max("class").over(same))
                 .where("least != greatest").select("shingle", "class").distinct(), "shared-shingles")
    # A linked set has at least percent of this one's shingles, so it may have to share that much fewer.
    enough = F.ceil(F.ceil(F.col("n_shingles") * percent / 100) * SHARED_PERCENT / 100)
    for _ in range(PRUNINGS):
        active = (held.groupBy("class").count().join(classes, "class").where(F.col("count") >= enough).select("class"))
        held = saved(held.join(active, "class").withColumn("least", F.min("class").over(same))
                     .withColumn("greatest", F.max("class").over(same))
                     .where("least != greatest").select("shingle", "class"), "shared-shingles")
    links = saved(_tasks(texts, _groups(classes, held), held, enough).groupBy("group", "part")
                  .applyInPandas(lambda task: _compare(task, percent), "a long, b long, n_links long"), "similar")

    joined = (classes.join(components(links).withColumnRenamed("node", "class"), "class", "left")
              .join(links.groupBy(F.col("a").alias("class")).agg(F.sum("n_links").alias("n_links")), "class", "left")
              .select("class", "id", F.coalesce("component", "class").alias("component"),
                      (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = saved(joined, "joined")
    names = saved(joined.groupBy("component").agg(F.min("id").alias("component_id")), "component-ids")
    found = saved(joined.join(names, "component").select("class", "component_id", "n_links"), "class-components")
    return rows.join(found, "class", "left").select(
        F.col("id").alias(id), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links"))


def keep_first(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One document of every component of similar ones, that with the smallest id, with all its columns.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    first = link_similar(docs, id, text, percent).where(F.col(id) == F.col("component_id")).select(id).distinct()
    return (docs.where(F.col(id).isNotNull()).join(first, id, "left_semi").dropDuplicates([id])
            .unionByName(docs.where(F.col(id).isNull())))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of near-duplicate documents over the whole corpus."""
    return link_similar(spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text"))
