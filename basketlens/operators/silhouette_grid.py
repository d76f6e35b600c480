"""Silhouette of large clusterings from a grid of cells, with a proven error bound.

The exact silhouette compares all pairs of distinct points. Here each point is
compared with cells instead: the members of a cluster between two cuts of each
axis, known by their number n, their mean and their mean squared distance v
from it. For a point at distance d from the mean, the distances to the n
members add up to

    at least n * d    and    at most n * sqrt(d * d + v)

since distance is convex and the square root is concave. The score of a point
falls with the mean distance to its own cluster and rises with that to the next
one, so these two sums enclose it. The result is the middle of the enclosed
range, and ``error`` is half its width.

The cuts are quantiles, so crowded places have small cells. Where the error
exceeds the tolerance, the model is scored again with twice as many cuts. Work
grows with points times cells, and the number of cells doesn't grow with the
data; a cell of one distinct point is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.silhouette import KEY, PS, QS, SilhouetteResult

# Task code of this module travels with the job, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Intervals of each axis at first and at most. A cluster has at most their square as cells.
FIRST_SIDE, LAST_SIDE = 64, 256
# Distances computed at once inside a task.
_AT_ONCE = 1 << 21


def _cells(points: DataFrame, side: int) -> pd.DataFrame:
    """Number, mean and spread of each cell; at most ``side`` squared for each model and cluster."""
    cuts = F.array(*[F.lit(i / side) for i in range(1, side)])
    axes = points.groupBy("model").agg(*[F.percentile_approx(c, cuts).alias(f"cuts_{c}") for c in (QS, PS)])

    def interval(c: str) -> Column:
        return F.size(F.filter(f"cuts_{c}", lambda cut: cut < F.col(c)))

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("w")) / F.sum("w")

    placed = points.join(F.broadcast(axes), "model").select(*KEY, "w", interval(QS).alias("column"), interval(PS).alias("row"))
    # Squares are taken from a corner of the cell, so far-off cells keep their digits.
    corner = placed.groupBy("model", "cluster", "column", "row").agg(F.min(QS).alias("q0"), F.min(PS).alias("p0"))
    near = placed.join(corner, ["model", "cluster", "column", "row"]).withColumns({"q": F.col(QS) - F.col("q0"), "p": F.col(PS) - F.col("p0")})
    cells = near.groupBy("model", "cluster", "column", "row", "q0", "p0").agg(
        F.sum("w").alias("n"), mean(F.col("q")).alias("q"), mean(F.col("p")).alias("p"), mean(F.col("q") ** 2 + F.col("p") ** 2).alias("square")
    )
    spread = F.greatest(F.lit(0.0), F.col("square") - F.col("q") ** 2 - F.col("p") ** 2)
    return cells.select("model", "cluster", "n", (F.col("q0") + F.col("q")).alias("q"), (F.col("p0") + F.col("p")).alias("p"), spread.alias("v")).toPandas()


def _scores(own: np.ndarray, sizes: np.ndarray, own_sums: np.ndarray, other_sums: np.ndarray) -> np.ndarray:
    """Scores of points of the clusters ``own`` from their distance sums to the own and the other clusters."""
    at = np.arange(len(own))
    members = sizes[own]
    a = own_sums[at, own] / np.maximum(members - 1, 1)
    means = np.divide(other_sums, sizes, out=np.full(other_sums.shape, np.inf), where=sizes > 0)
    means[at, own] = np.inf
    b = means.min(axis=1)
    top = np.maximum(a, b)
    return np.where(members > 1, np.divide(b - a, top, out=np.zeros(len(own)), where=top > 0), 0.0)


def _enclosed(points: DataFrame, cells: pd.DataFrame, k: int) -> dict[str, tuple[float, float]]:
    """Lowest and highest possible mean score of each model."""
    grids = {}
    for model, part in cells.groupby("model"):
        members = np.zeros((len(part), k))
        members[np.arange(len(part)), part["cluster"].to_numpy()] = part["n"]
        grids[model] = (part["q"].to_numpy(), part["p"].to_numpy(), part["v"].to_numpy(), members)
    shared = points.sparkSession.sparkContext.broadcast(grids)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, part in batch.groupby("model"):
                q, p, v, members = shared.value[model]
                sizes = members.sum(axis=0)
                step = max(1, _AT_ONCE // len(q))
                low = high = 0.0
                for start in range(0, len(part), step):
                    some = part.iloc[start : start + step]
                    squares = (some[QS].to_numpy()[:, None] - q) ** 2 + (some[PS].to_numpy()[:, None] - p) ** 2
                    least, most = np.sqrt(squares) @ members, np.sqrt(squares + v) @ members
                    own, w = some["cluster"].to_numpy(), some["w"].to_numpy()
                    low += float(w @ _scores(own, sizes, most, least))
                    high += float(w @ _scores(own, sizes, least, most))
                yield pd.DataFrame({"model": [model], "low": [low], "high": [high], "n": [float(part["w"].sum())]})

    # Stated partitions: adaptive execution would merge the small input into few long tasks.
    spread = points.repartition(4 * points.sparkSession.sparkContext.defaultParallelism, QS, PS)
    sums = spread.mapInPandas(score, "model string, low double, high double, n double").groupBy("model").agg(F.sum("low"), F.sum("high"), F.sum("n"))
    return {model: (low / n, high / n) for model, low, high, n in sums.collect()}


def bounded_silhouettes(labelled: DataFrame, k: int, tolerance: float = 0.01) -> dict[str, SilhouetteResult]:
    """Mean silhouette per model of labelled rows (model, quantity_scaled, price_scaled, cluster in 0..k-1), with its ``error``.

    Rows may carry a ``weight``. Undefined scores are None, as for the exact
    silhouette. The error exceeds ``tolerance`` only if the finest grid can't
    keep it.
    """
    weight = F.sum("weight") if "weight" in labelled.columns else F.count(F.lit(1))
    points = labelled.groupBy(*KEY).agg(weight.cast("double").alias("w")).cache()
    results: dict[str, SilhouetteResult] = {}
    side, open_points = FIRST_SIDE, points
    try:
        while True:
            cells = _cells(open_points, side)
            totals = cells.groupby(["model", "cluster"])["n"].sum()
            scorable = []
            for model, sizes in totals.groupby("model"):
                rows = int(sizes.sum())
                results[model] = SilhouetteResult(model, rows, rows, None)
                if 2 <= len(sizes) < rows:
                    scorable.append(model)
            if not scorable:
                return results
            scored = open_points.where(F.col("model").isin(scorable))
            for model, (low, high) in _enclosed(scored, cells, k).items():
                rows = results[model].rows
                results[model] = SilhouetteResult(model, rows, rows, (low + high) / 2, (high - low) / 2)
            wide = [m for m in scorable if results[m].error > tolerance]
            if not wide or side >= LAST_SIDE:
                return results
            side, open_points = 2 * side, points.where(F.col("model").isin(wide))
    finally:
        points.unpersist()
