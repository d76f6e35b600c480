"""k-means on standardised (quantity, price) points, many restarts in one pass.

Training points repeat a lot (integer quantities, prices in cents inside the
outlier fences), so each point set is first collapsed to distinct values with
a weight; Lloyd's algorithm and its cost are the same on weighted distinct
points as on the raw rows.

All restarts of all point sets run together: every step is one aggregation
grouped by (set, restart[, cluster]), so ten restarts of three slices cost the
same number of Spark jobs as one run. The distinct points are cached once. Each
step repeats them, as it reads them, for the runs that are still moving.

* Seeding is greedy k-means++ (Arthur & Vassilvitskii 2007, with the local
  trials of scikit-learn): each next centre is drawn with probability
  proportional to weight x squared distance, using exponential keys
  ``log(u) / (w d^2)`` and ``max_by`` (Efraimidis & Spirakis 2006), and the
  candidate that lowers the cost most is kept.
* Lloyd iterations update every centre to its members' weighted mean until no
  centre moves (or ``max_iter``). An empty cluster keeps its centre.
* The restart with the lowest cost wins; centres are then relabelled so that
  0 is the highest-price centre and 2 the higher-quantity one of the rest.

Points that hardly repeat are first summarised (``fit_summarised``): restarts
run on the weighted means of small cells, and only the best run goes on over
the points themselves.

Only centres and per-cluster sums (sets x restarts x k numbers) reach the
driver.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

QS, PS, W = "quantity_scaled", "price_scaled", "weight"
_INF = float("inf")
#: Squared distance that a centre may still move by when its run stops.
STILL = 1e-12
#: Repeated points that one task handles in a step.
TASK_ROWS = 20_000
#: Cells per standard deviation of the summaries.
CELLS = 64


@dataclass(frozen=True)
class Clustering:
    centers: tuple  # ((cluster id, (quantity_scaled, price_scaled)), ...) sorted by id
    cost: float | None = None


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct (quantity_scaled, price_scaled) with how many rows hold each.

    Points that already carry a ``weight`` column are summed by point instead.
    """
    if W in points.columns:
        return points.groupBy(QS, PS).agg(F.sum(W).cast("double").alias(W))
    return points.groupBy(QS, PS).agg(F.count(F.lit(1)).cast("double").alias(W))


def nearest(qs: Column, ps: Column, centers) -> Column:
    """Id of the nearest of fixed centres; ties go to the lower id."""
    best_c, best_d = None, None
    for cid, (cq, cp) in centers:
        dq, dp = qs - F.lit(float(cq)), ps - F.lit(float(cp))
        d = dq * dq + dp * dp
        if best_c is None:
            best_c, best_d = F.lit(cid), d
        else:
            best_c = F.when(d < best_d, F.lit(cid)).otherwise(best_c)
            best_d = F.least(d, best_d)
    return best_c.cast("int")


def squared_distance_to_nearest(qs: Column, ps: Column, centers) -> Column:
    ds = []
    for _, (cq, cp) in centers:
        dq, dp = qs - F.lit(float(cq)), ps - F.lit(float(cp))
        ds.append(dq * dq + dp * dp)
    return F.least(*ds) if len(ds) > 1 else ds[0]


def canonical_ids(centers: list) -> tuple:
    """Relabel centres by meaning: 0 has the highest price, 2 the higher quantity of the rest."""
    remaining = sorted(centers, key=lambda c: (-c[1], -c[0]))
    ordered = [remaining[0]] if remaining else []
    rest = sorted(remaining[1:], key=lambda c: (-c[0], -c[1]))
    if len(rest) == 2:
        ordered += [rest[1], rest[0]]  # id 1 the lower-quantity one, id 2 the higher
    else:
        ordered += rest
    return tuple((i, (float(c[0]), float(c[1]))) for i, c in enumerate(ordered))


# ---------------------------------------------------------------- per-run centres as literals
# A run is one (point set, restart); its id is job * restarts + restart. The
# centres of all runs travel as one literal array indexed by run id, so each
# row looks its centres up once and the distances read plain columns.


def _repeated(points: DataFrame, runs, restarts: int) -> DataFrame:
    """Each point once for every one of ``runs`` (job, restart) of its set."""
    table = [[] for _ in range(max(j for j, _ in runs) + 1)]
    for j, r in sorted(runs):
        table[j].append(r)
    of_job = F.get(F.from_json(F.lit(json.dumps(table)), "array<array<int>>"), F.col("job"))
    return points.withColumn("restart", F.explode(of_job)).withColumn("run", F.col("job") * F.lit(restarts) + F.col("restart"))


def _with_distances(reps: DataFrame, centres: dict, restarts: int, kmax: int) -> DataFrame:
    """Add _d0.._d{kmax-1}: squared distance to each centre slot of the row's run (+inf if absent)."""
    runs = max(j * restarts + r for j, r in centres) + 1
    table = [[] for _ in range(runs)]
    for (j, r), cs in centres.items():
        table[j * restarts + r] = [float(v) for c in cs for v in c]
    # One text literal parsed once by constant folding (floats print exactly with repr).
    lit_table = F.from_json(F.lit(json.dumps(table)), "array<array<double>>")
    staged = reps.withColumn("_cent", F.element_at(lit_table, F.col("run") + 1))
    dists = {}
    for c in range(kmax):
        dq = F.col(QS) - F.col("_cent")[2 * c]
        dp = F.col(PS) - F.col("_cent")[2 * c + 1]
        dists[f"_d{c}"] = F.when(F.size("_cent") > 2 * c, dq * dq + dp * dp).otherwise(F.lit(_INF))
    return staged.withColumns(dists)


def _nearest_slot(kmax: int) -> tuple:
    """(slot of the nearest centre, its squared distance) over columns _d0.._d{kmax-1}; ties to the lower slot."""
    best_c, best_d = F.lit(0), F.col("_d0")
    for c in range(1, kmax):
        best_c = F.when(F.col(f"_d{c}") < best_d, F.lit(c)).otherwise(best_c)
        best_d = F.least(F.col(f"_d{c}"), best_d)
    return best_c, best_d


def _uniform(salt: int) -> Column:
    """A uniform number in (0, 1) fixed by the point, its run and ``salt``; independent of partitioning.

    Coordinates count to about a millionth, so the last digits of the scaler, which depend on
    the order of its sums, don't change the start.
    """
    point = [F.rint(F.col(c) * F.lit(float(2**20))).cast("long") for c in (QS, PS)]
    h = F.pmod(F.xxhash64(*point, F.col("job"), F.col("restart"), F.lit(salt)), F.lit(2**53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def _local_trials(k: int) -> int:
    return 2 + int(math.log(k)) if k > 1 else 1


def _seed_centres(points: DataFrame, ks: dict, restarts: int, seed: int) -> dict:
    """Greedy k-means++ seeding of every (job, restart), all runs at once."""
    kmax = max(ks.values())
    trials = _local_trials(kmax)
    centres = {(j, r): [] for j in ks for r in range(restarts)}
    # First centre: one point per run drawn with probability proportional to its weight.
    keyed = _repeated(points, centres, restarts).withColumn("_key", F.log(_uniform(seed)) / F.col(W))
    for row in keyed.groupBy("job", "restart").agg(F.max_by(F.struct(QS, PS), F.col("_key")).alias("c")).collect():
        centres[(row["job"], row["restart"])].append((row["c"][QS], row["c"][PS]))
    for step in range(1, kmax):
        active = {run for run in centres if ks[run[0]] > step}
        if not active:
            break
        _, d2 = _nearest_slot(step)
        near = _with_distances(_repeated(points, active, restarts), centres, restarts, step).withColumn("_d2", d2).drop("_cent")
        keyed = near.withColumns(
            {f"_k{t}": F.try_divide(F.log(_uniform(seed + 1000 * step + t)), F.col(W) * F.col("_d2")) for t in range(trials)}
        )
        picks = keyed.groupBy("job", "restart").agg(
            *[F.max_by(F.struct(QS, PS), F.col(f"_k{t}")).alias(f"c{t}") for t in range(trials)]
        ).collect()
        # A run whose points all sit on its centres already has no candidate: it keeps fewer centres.
        candidates = {
            (r["job"], r["restart"]): [(r[f"c{t}"][QS], r[f"c{t}"][PS]) for t in range(trials)]
            for r in picks
            if all(r[f"c{t}"] is not None for t in range(trials))
        }
        active = {run for run in active if run in candidates}
        if not active:
            break
        # Keep the candidate that lowers the weighted cost most.
        tried = _with_distances(near.drop(*[f"_d{c}" for c in range(step)]), candidates, restarts, trials)
        costs = tried.where(F.col("run").isin([j * restarts + r for j, r in active])).groupBy("job", "restart").agg(
            *[F.sum(F.col(W) * F.least(F.col("_d2"), F.col(f"_d{t}"))).alias(f"p{t}") for t in range(trials)]
        ).collect()
        for r in costs:
            run = (r["job"], r["restart"])
            if run not in active:
                continue
            best_t = min(range(trials), key=lambda t: (r[f"p{t}"], t))
            centres[run].append(candidates[run][best_t])
    return centres


def _lloyd(points: DataFrame, centres: dict, restarts: int, max_iter: int, tol: float) -> tuple[dict, dict]:
    kmax = max(len(cs) for cs in centres.values())
    slot, d2 = _nearest_slot(kmax)
    active = set(centres)
    iterations = 0
    for _ in range(max_iter):
        if not active:
            break
        stats = (
            _with_distances(_repeated(points, active, restarts), centres, restarts, kmax)
            .withColumn("_c", slot)
            .groupBy("job", "restart", "_c")
            .agg(F.sum(W).alias("n"), F.sum(F.col(W) * F.col(QS)).alias("sq"), F.sum(F.col(W) * F.col(PS)).alias("sp"))
            .collect()
        )
        moved = set()
        new = {run: list(cs) for run, cs in centres.items()}
        for r in stats:
            run = (r["job"], r["restart"])
            if run not in active or r["n"] == 0:
                continue
            c = (r["sq"] / r["n"], r["sp"] / r["n"])
            old = new[run][r["_c"]]
            if (c[0] - old[0]) ** 2 + (c[1] - old[1]) ** 2 > tol:
                moved.add(run)
            new[run][r["_c"]] = c
        centres = new
        active = moved
        iterations += 1
    costs = {
        (r["job"], r["restart"]): r["cost"]
        for r in _with_distances(_repeated(points, centres, restarts), centres, restarts, kmax)
        .groupBy("job", "restart")
        .agg(F.sum(F.col(W) * d2).alias("cost"))
        .collect()
    }
    log.debug("k-means: %d Lloyd iterations", iterations)
    return centres, costs


def fit_many(jobs: dict, seed: int = 42, restarts: int = 10, max_iter: int = 300, tol: float = STILL) -> dict:
    """Best of ``restarts`` k-means runs for each point set; all runs share every Spark job.

    ``jobs`` maps a key to (points, k) where points have quantity_scaled and
    price_scaled. Iterations stop when no centre moves by more than ``tol``
    (squared distance). Returns key -> Clustering (centres by ``canonical_ids``).
    """
    keys = list(jobs)
    stacked = None
    for j, key in enumerate(keys):
        one = weighted_points(jobs[key][0]).withColumn("job", F.lit(j))
        stacked = one if stacked is None else stacked.unionByName(one)
    cached = stacked.cache()
    try:
        points = cached.coalesce(1 + cached.count() * restarts // TASK_ROWS)
        ks = {j: int(jobs[key][1]) for j, key in enumerate(keys)}
        centres = _seed_centres(points, ks, restarts, seed)
        centres, costs = _lloyd(points, centres, restarts, max_iter, tol)
    finally:
        cached.unpersist()
    out = {}
    for j, key in enumerate(keys):
        runs = [(costs.get((j, r), _INF), r) for r in range(restarts)]
        best_cost, best_r = min(runs)
        out[key] = Clustering(canonical_ids(centres[(j, best_r)]), best_cost)
    return out


def fit(points: DataFrame, k: int = 3, seed: int = 42, restarts: int = 10, max_iter: int = 300) -> Clustering:
    """Best of ``restarts`` k-means runs on one point set."""
    return fit_many({"": (points, k)}, seed, restarts, max_iter)[""]


def fit_summarised(points: DataFrame, k: int = 3, seed: int = 42, restarts: int = 10, max_iter: int = 300) -> Clustering:
    """k-means for points that hardly repeat.

    Standardised points inside the outlier fences lie within a few deviations,
    so they fill a bounded number of cells, however many there are. All restarts
    run on the cells' weighted means. The best one then iterates over the points
    until no centre moves.
    """
    cell = [F.floor(F.col(c) * CELLS) for c in (QS, PS)]
    summaries = points.groupBy(*cell).agg(F.avg(QS).alias(QS), F.avg(PS).alias(PS), F.count(F.lit(1)).cast("double").alias(W)).select(QS, PS, W)
    start = [center for _, center in fit(summaries, k, seed, restarts, max_iter).centers]
    cached = points.select(QS, PS, F.lit(1.0).alias(W), F.lit(0).alias("job")).cache()
    try:
        centres, costs = _lloyd(cached, {(0, 0): start}, 1, max_iter, STILL)
    finally:
        cached.unpersist()
    return Clustering(canonical_ids(centres[0, 0]), costs[0, 0])


def fit_report(points: DataFrame, clustering: Clustering) -> DataFrame:
    """One row per cluster: centre, members (rows whose nearest centre it is) and the total cost."""
    centers = clustering.centers
    qs, ps = F.col(QS), F.col(PS)
    labelled = points.select(
        nearest(qs, ps, centers).alias("cluster"), squared_distance_to_nearest(qs, ps, centers).alias("_d2")
    )
    total = labelled.agg(F.sum("_d2")).scalar()
    members = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    center_col = None
    for cid, (cq, cp) in centers:
        arr = F.array(F.lit(cq), F.lit(cp))
        center_col = F.when(F.col("cluster") == cid, arr) if center_col is None else center_col.when(F.col("cluster") == cid, arr)
    return members.select(F.col("cluster").cast("int"), center_col.alias("center"), "members", total.alias("cost"))


def fixed_start(points: DataFrame, start, iterations: int = 20, decimals: int = 6) -> tuple:
    """Lloyd iterations from given centres; each update is the members' mean rounded to ``decimals``.

    A cluster with no members keeps its centre. Returns (centres, members of the last assignment).
    """
    weighted = weighted_points(points).cache()
    try:
        centers = tuple((int(c), (float(q), float(p))) for c, (q, p) in start)
        members = {}
        for _ in range(iterations):
            stats = (
                weighted.select(nearest(F.col(QS), F.col(PS), centers).alias("c"), QS, PS, W)
                .groupBy("c")
                .agg(
                    F.sum(W).alias("n"),
                    (F.sum(F.col(QS) * F.col(W)) / F.sum(W)).alias("mq"),
                    (F.sum(F.col(PS) * F.col(W)) / F.sum(W)).alias("mp"),
                )
                .collect()
            )
            got = {r["c"]: r for r in stats}
            members = {cid: int(got[cid]["n"]) if cid in got else 0 for cid, _ in centers}
            centers = tuple(
                (cid, (round(got[cid]["mq"], decimals), round(got[cid]["mp"], decimals)) if cid in got else c)
                for cid, c in centers
            )
        return centers, members
    finally:
        weighted.unpersist()
