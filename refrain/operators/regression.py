"""Ridge regression from sums alone: one aggregation, however many rows there are."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    """A fact's share in the prediction: ``factor`` times its distance from ``mean``."""

    fact: str
    mean: float
    factor: float


@dataclass(frozen=True)
class Ridge:
    intercept: float
    terms: tuple[Term, ...]

    def prediction(self) -> Column:
        """The prediction for a row; a missing fact counts as its mean."""
        out = F.lit(self.intercept)
        for term in self.terms:
            distance = F.coalesce(F.col(term.fact).cast("double") - F.lit(term.mean), F.lit(0.0))
            out = out + F.lit(term.factor) * distance
        return out


def fit_ridge(rows: DataFrame, target: str, facts: Sequence[str], penalty: float = 1.0) -> Ridge | None:
    """Fit ``target`` by least squares on standardised facts, plus ``penalty`` times their squared weights.

    A NULL fact takes the mean of the rows that have it. Facts are scaled by their population
    standard deviation after that; a constant fact has no weight. Rows without a target don't
    count, and None is returned when none is left.

    The driver receives one row of sums over each pair of facts, and sums of whole numbers are
    exact, so means and deviations lose no digits to cancellation.
    """
    x = {fact: F.col(fact).cast("double") for fact in facts}
    y = F.col(target).cast("double")
    sums = [F.count(y).alias("n"), F.sum(y).alias("y")]
    for a in facts:
        has = x[a].isNotNull()
        sums += [F.count(x[a]).alias(f"n {a}"), F.sum(x[a]).alias(f"x {a}"), F.sum(F.when(has, y)).alias(f"y {a}"),
                 F.sum(x[a] * y).alias(f"xy {a}")]
    pairs = list(combinations_with_replacement(facts, 2))
    for a, b in pairs:
        both = x[a].isNotNull() & x[b].isNotNull()
        sums += [F.count_if(both).alias(f"n {a} {b}"), F.sum(F.when(both, x[a])).alias(f"a {a} {b}"),
                 F.sum(F.when(both, x[b])).alias(f"b {a} {b}"), F.sum(x[a] * x[b]).alias(f"ab {a} {b}")]
    row = rows.where(y.isNotNull()).agg(*sums).first()
    total = {name: Fraction(value or 0) for name, value in row.asDict().items()}
    if not total["n"]:
        return None
    mean = {a: total[f"x {a}"] / total[f"n {a}"] if total[f"n {a}"] else Fraction(0) for a in facts}
    shared = {}
    for a, b in pairs:
        key = f"{a} {b}"
        shared[a, b] = shared[b, a] = (total[f"ab {key}"] - mean[a] * total[f"b {key}"] - mean[b] * total[f"a {key}"]
                                       + mean[a] * mean[b] * total[f"n {key}"])
    used = [a for a in facts if shared[a, a] > 0]
    deviation = {a: float(shared[a, a] / total["n"]) ** 0.5 for a in used}
    gram = np.array([[float(shared[a, b]) / deviation[a] / deviation[b] for b in used] for a in used]).reshape(len(used), len(used))
    right = np.array([float(total[f"xy {a}"] - mean[a] * total[f"y {a}"]) / deviation[a] for a in used])
    weights = np.linalg.solve(gram + penalty * np.eye(len(used)), right)
    return Ridge(float(total["y"] / total["n"]),
                 tuple(Term(a, float(mean[a]), float(w) / deviation[a]) for a, w in zip(used, weights)))
