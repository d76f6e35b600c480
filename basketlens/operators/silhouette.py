"""Silhouette of clusterings (Rousseeuw 1987), exact or sampled.

For a point in cluster A, ``a`` is its mean Euclidean distance to the other
members of A, ``b`` the lowest mean distance to the members of another
non-empty cluster, and ``s = (b - a) / max(a, b)`` (0 when both are 0, and 0
for a point alone in its cluster). A clustering's score is the mean of ``s``
over its rows; it is undefined (None) with fewer than 2 non-empty clusters or
when every point is its own cluster.

Several clusterings (say one per model) are scored in one pass: rows carry a
``model`` column. The exact score needs every pairwise distance within a
model. Rows are first collapsed to distinct (model, point, cluster) values
with a row count, which is exact (repeats sit at distance 0 from each other).
The distinct points are dealt into blocks of about ``BLOCK_ROWS``, and tasks
compare one block with another; the distance sums of a point from all blocks
add up to the exact sums. A task holds two blocks at a time and no points reach
the driver. The work is quadratic in the number of distinct points only, never
in rows.

The sampled score evaluates a deterministic random sample of rows, each still
measured exactly against all points of its model, so its error is the
sampling error of a mean of values in [-1, 1].
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Task code of this module travels with the job, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QS, PS = "quantity_scaled", "price_scaled"
KEY = ["model", QS, PS, "cluster"]
# Distinct points of a block, on average.
BLOCK_ROWS = 4_096
# Rows of the distance matrix computed at once inside a task.
_TASK_CHUNK = 512
# Rows that the sampled silhouette of a very large model scores; the standard error is about 0.3 / sqrt(this).
SAMPLE_ROWS = 14_400


@dataclass(frozen=True)
class SilhouetteResult:
    model: str
    rows: int
    scored_rows: int
    silhouette: float | None
    error: float | None = None  # how far the exact value may be off, where that is known


def _distance_sums(evaluate: DataFrame, reference: DataFrame, k: int, evaluate_blocks: int, reference_blocks: int) -> DataFrame:
    """Evaluated points with their weighted distance sums to the reference members of their model, per cluster."""
    schema = ", ".join([f"model string, {QS} double, {PS} double, cluster int, we double", *(f"s{c} double" for c in range(k))])

    def sums_of_pair(points: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        members = np.zeros((len(others), k))
        members[np.arange(len(others)), others["cluster"].to_numpy(dtype=np.int64)] = others["w"]
        oq, op = others[QS].to_numpy(), others[PS].to_numpy()
        q, p = points[QS].to_numpy()[:, None], points[PS].to_numpy()[:, None]
        sums = np.zeros((len(points), k))
        for lo in range(0, len(points), _TASK_CHUNK):
            part = slice(lo, lo + _TASK_CHUNK)
            sums[part] = np.sqrt((q[part] - oq) ** 2 + (p[part] - op) ** 2) @ members
        return points[[*KEY, "we"]].assign(**{f"s{c}": sums[:, c] for c in range(k)})

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64(QS, PS), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    pair = ["model", "block", "other"]
    left = evaluate.select(*KEY, "we", block(evaluate_blocks).alias("block"), every(reference_blocks).alias("other"))
    right = reference.select(*KEY, "w", every(evaluate_blocks).alias("block"), block(reference_blocks).alias("other"))
    right = right.toDF(*right.columns)  # both sides may come from one table; new columns tell them apart
    # Stated partitions spread the quadratic work: adaptive execution would merge the small inputs into one task.
    parts = max(4 * evaluate.sparkSession.sparkContext.defaultParallelism, evaluate_blocks * reference_blocks // 4)
    sums = (
        left.repartition(parts, *pair).groupBy(*pair)
        .cogroup(right.repartition(parts, *pair).groupBy(*pair))
        .applyInPandas(sums_of_pair, schema)
    )
    return sums.groupBy(*KEY).agg(F.max("we").alias("we"), *[F.sum(f"s{c}").alias(f"s{c}") for c in range(k)])


def _size_lookup(sizes: dict) -> Column:
    pairs = []
    for (model, c), n in sizes.items():
        pairs += [F.lit(f"{model}\x00{c}"), F.lit(float(n))]
    return F.create_map(*pairs)


def _sized(sizes_map: Column, cluster) -> Column:
    return F.coalesce(sizes_map[F.concat(F.col("model"), F.lit("\x00"), F.lit(cluster).cast("string"))], F.lit(0.0))


def silhouettes(
    labelled: DataFrame, k: int, sample_rows: int | None = None, seed: int = 42
) -> dict[str, SilhouetteResult]:
    """Mean silhouette per model of labelled rows (model, quantity_scaled, price_scaled, cluster in 0..k-1).

    Rows may carry a ``weight`` column (how many rows each stands for). With
    ``sample_rows`` = n, a model of N rows scores the share n / (n + N - 1) of
    them, each against all rows. The column ``row_hash`` decides, so the sample
    does not depend on partitions or order; sampling needs unweighted rows.
    """
    weighted = "weight" in labelled.columns
    if weighted and sample_rows is not None:
        raise ValueError("sampling needs one row per point, not weighted rows")
    count = F.sum("weight") if weighted else F.count(F.lit(1))
    row_weights = labelled.groupBy(*KEY).agg(count.cast("double").alias("w")).cache()
    try:
        size_rows = row_weights.groupBy("model", "cluster").agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("d")).collect()
        sizes = {(r["model"], int(r["cluster"])): float(r["n"]) for r in size_rows}
        distinct_of = {}
        for r in size_rows:
            distinct_of[r["model"]] = distinct_of.get(r["model"], 0) + int(r["d"])
        models = sorted({m for m, _ in sizes})
        rows = {m: int(sum(n for (mm, _), n in sizes.items() if mm == m)) for m in models}
        results = {}
        scorable = []
        for m in models:
            nonempty = sum(1 for (mm, _), n in sizes.items() if mm == m and n > 0)
            if nonempty < 2 or nonempty >= rows[m]:
                results[m] = SilhouetteResult(m, rows[m], rows[m], None)
            else:
                scorable.append(m)
        if not scorable:
            return results

        fractions = {m: sample_rows / (sample_rows + rows[m] - 1) if sample_rows else 1.0 for m in scorable}
        if sample_rows is None:
            evaluate = row_weights.where(F.col("model").isin(scorable)).withColumnRenamed("w", "we")
        else:
            draw = F.pmod(F.xxhash64(F.lit(seed), "row_hash"), F.lit(1 << 30)) / F.lit(float(1 << 30))
            frac = F.coalesce(*[F.when(F.col("model") == m, F.lit(f)) for m, f in fractions.items()])
            evaluate = (
                labelled.where(F.col("model").isin(scorable) & (draw < frac))
                .groupBy(*KEY)
                .agg(F.count(F.lit(1)).cast("double").alias("we"))
            )

        reference = row_weights.where(F.col("model").isin(scorable))
        largest = max(distinct_of[m] for m in scorable)
        scored = min(largest, sample_rows) if sample_rows else largest
        sums = _distance_sums(evaluate, reference, k, math.ceil(scored / BLOCK_ROWS), math.ceil(largest / BLOCK_ROWS))

        sizes_map = _size_lookup(sizes)
        cl = F.col("cluster")
        own_n = F.coalesce(*[F.when(cl == c, _sized(sizes_map, c)) for c in range(k)])
        own_sum = F.coalesce(*[F.when(cl == c, F.col(f"s{c}")) for c in range(k)])
        elsewhere = [
            F.when((cl != c) & (_sized(sizes_map, c) > 0), F.col(f"s{c}") / _sized(sizes_map, c)) for c in range(k)
        ]
        b_ = F.least(*elsewhere) if len(elsewhere) > 1 else elsewhere[0]
        a_ = own_sum / (own_n - F.lit(1.0))
        top = F.greatest(a_, b_)
        s = F.when(own_n <= 1, F.lit(0.0)).when(top == 0, F.lit(0.0)).otherwise((b_ - a_) / top)
        per_model = (
            sums.select("model", "we", s.alias("s"))
            .groupBy("model")
            .agg(F.sum(F.col("we") * F.col("s")).alias("t"), F.sum("we").alias("n"))
            .collect()
        )
        for r in per_model:
            results[r["model"]] = SilhouetteResult(r["model"], rows[r["model"]], int(r["n"]), float(r["t"]) / float(r["n"]))
        return results
    finally:
        row_weights.unpersist()


def silhouette(labelled: DataFrame, k: int, sample_rows: int | None = None, seed: int = 42) -> SilhouetteResult:
    """Mean silhouette of one clustering (rows without a model column)."""
    res = silhouettes(labelled.withColumn("model", F.lit("")), k, sample_rows, seed)
    return res.get("", SilhouetteResult("", 0, 0, None))
