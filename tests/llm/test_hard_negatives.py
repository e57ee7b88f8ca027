"""Hard negatives against a full comparison of small vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refrain.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, found int"


def compared(rows, percent=80):
    """The same report from sorted lists of all scores."""
    whole = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label, *_ in rows
             if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for anchor, label, vector in whole:
        if anchor % 4:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, own, other in whole if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [s for s in scores if s[2] != label and percent * -positive <= 100 * -s[0] <= 100 * -positive]
            out += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(fitting[:5], 1)]
    return sorted(out)


def made_up(n=120):
    rng = random.Random(3)
    base = [[round(rng.gauss(0.3, 0.4), 1) for _ in range(6)] for _ in range(25)]  # few values, so many ties
    rows = [(i, rng.choice(base), rng.randint(0, 2)) for i in range(n)]
    rows += [(200, None, 1), (204, [0.5, None], 1), (208, [math.inf] * 6, 1), (212, [math.nan], 0), (216, [1.0] * 6, None),
             (None, [1.0] * 6, 1), (220, [], 1), (224, [0.5, 0.5], 0), (228, [9.0] * 6, 77)]
    return [(*row, "x", 1, 2) for row in rows]


@pytest.mark.parametrize("block", [50_000, 30])
def test_every_anchor_gets_its_nearest_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "CANDIDATES", block)
    monkeypatch.setattr(negatives, "ANCHORS", block // 3)
    rows = made_up()
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, found.collect())) == compared(rows)


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [3, 200, 100_000, 2**29, 2**70])
def test_packed_products_are_exact(size):
    rng = random.Random(size)
    a, c = ([[float(rng.randint(-size, size)) for _ in range(5)] for _ in range(n)] for n in (4, 11))
    wanted = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in c] for p in a]
    limit = negatives.LARGEST
    assert negatives.products(np.array(a), np.array(c)).tolist() == [[max(-limit, min(limit, s)) for s in row] for row in wanted]
