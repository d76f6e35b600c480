"""Customer features, fences and clusters against numpy."""

import collections
import math
import random

import numpy as np
import pytest

from basketlens.operators import customers, kmeans
from basketlens.session import fresh_folder
from basketlens.sources.model_store import load_store, read_store_tables


def features_of(rows) -> dict:
    bought = collections.defaultdict(lambda: [0, 0.0])
    for r in rows:
        if r.CustomerID and (r.Quantity or 0) > 0 and r.UnitPrice is not None and math.isfinite(r.UnitPrice):
            total = bought[r.CustomerID.removesuffix(".0")]
            total[0] += r.Quantity
            total[1] += r.Quantity * r.UnitPrice
    return {c: (q, v / q) for c, (q, v) in bought.items()}


def best_cost(points: np.ndarray, k: int, restarts: int = 10) -> float:
    """The lowest cost of full k-means++ runs."""
    rng, costs = np.random.default_rng(5), []
    for _ in range(restarts):
        centers = points[rng.integers(len(points))][None]
        while len(centers) < k:
            d = ((points[:, None] - centers) ** 2).sum(2).min(1)
            centers = np.vstack([centers, points[rng.choice(len(points), p=d / d.sum())]])
        for _ in range(300):
            label = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
            moved = np.array([points[label == c].mean(0) if (label == c).any() else centers[c] for c in range(k)])
            if np.allclose(moved, centers, atol=1e-12):
                break
            centers = moved
        costs.append(((points[:, None] - centers) ** 2).sum(2).min(1).sum())
    return min(costs)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_segments_equal_the_trainers_steps(spark, request, which):
    landed = spark.read.parquet(f"{request.getfixturevalue(which)}/landed_batches.parquet")
    expected = features_of(landed.collect())
    folder = fresh_folder(spark, "test-customers")
    got = {r.customer_id: r for r in customers.segment_customers(landed, folder).collect()}
    assert {c: r.quantity for c, r in got.items()} == {c: q for c, (q, _) in expected.items()}
    assert all(math.isclose(r.price, expected[c][1], rel_tol=1e-9) for c, r in got.items())

    ids = sorted(got)
    points = np.array([(got[c].quantity, got[c].price) for c in ids], float)
    low, high = np.quantile(points, 0.25, axis=0), np.quantile(points, 0.75, axis=0)
    inside = ((points >= low - 1.5 * (high - low)) & (points <= high + 1.5 * (high - low))).all(1)
    assert [got[c].in_training for c in ids] == inside.tolist()

    scaled = (points - points[inside].mean(0)) / points[inside].std(0)
    store = load_store(*read_store_tables(spark, folder))
    centers = np.array([center for _, center in store.get(customers.MODEL).centers])
    distance = ((scaled[:, None] - centers) ** 2).sum(2)
    label = distance.argmin(1)
    assert [got[c].customer_cluster for c in ids] == label.tolist()
    assert distance[inside].min(1).sum() <= 1.01 * best_cost(scaled[inside], 3)
    for c, center in enumerate(centers):
        assert np.allclose(center, scaled[inside & (label == c)].mean(0), atol=1e-4)
    assert centers[0, 1] == centers[:, 1].max() and centers[2, 0] >= centers[1, 0]


def test_few_and_no_customers(spark):
    # Lines made up for the test.
    schema = "CustomerID string, Quantity int, UnitPrice double"
    lines = [("7.0", 2, 1.5), ("7", 1, 3.0), ("8", -1, 3.0), ("", 1, 1.0), (None, 1, 1.0), ("9", 4, float("nan"))]
    got = customers.segment_customers(spark.createDataFrame(lines, schema), fresh_folder(spark, "one-customer")).collect()
    assert [tuple(r) for r in got] == [("7", 3, 2.0, True, 0)]
    assert customers.segment_customers(spark.createDataFrame([], schema), fresh_folder(spark, "no-customer")).count() == 0


def test_summaries_find_the_clusters_of_points_that_do_not_repeat(spark):
    rng = random.Random(1)
    rows = [(rng.gauss(m, 0.3), rng.gauss(-m, 0.3)) for m in (-2, 0, 2) for _ in range(4000)]
    fitted = kmeans.fit_summarised(spark.createDataFrame(rows, f"{kmeans.QS} double, {kmeans.PS} double"))
    assert fitted.cost <= 1.01 * best_cost(np.array(rows), 3, restarts=5)
