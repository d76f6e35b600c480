"""The silhouette from grid cells encloses the exact one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators.silhouette import PS, QS, silhouettes
from basketlens.operators.silhouette_grid import bounded_silhouettes
from basketlens.plans import training_reports


def labelled(spark, rows, tail=1.0):
    """Two models of three overlapping clusters; ``tail`` stretches the outer points."""
    noise = [F.randn(seed) * F.exp(F.randn(seed + 10) * F.lit(tail - 1)) for seed in (1, 2)]
    cluster = (F.col("id") % 3).cast("int")
    points = spark.range(rows).select(cluster.alias("cluster"), (noise[0] * 0.7 + cluster).alias(QS), (noise[1] * 0.7 - (cluster == 1).cast("int") * 2).alias(PS))
    return points.withColumn("model", F.explode(F.array(F.lit("a"), F.lit("b")))).where("model = 'a' OR cluster < 2")


@pytest.mark.parametrize("tail", [1.0, 2.0])
def test_exact_value_lies_within_the_error(spark, tail):
    points = labelled(spark, 12_000, tail).cache()
    exact, bounded = silhouettes(points, 3), bounded_silhouettes(points, 3)
    assert set(bounded) == {"a", "b"}
    for model, result in bounded.items():
        assert result.rows == exact[model].rows and result.error <= 0.01
        assert abs(result.silhouette - exact[model].silhouette) <= result.error + 1e-9
    points.unpersist()


def test_a_million_points(spark):
    points = labelled(spark, 1_000_000).where("model = 'a'")
    result = bounded_silhouettes(points, 3)["a"]
    assert result.rows == 1_000_000 and result.error <= 0.01


def test_undefined_and_repeated_points(spark):
    rows = [("one cluster", 0.0, 0.0, 0, 5.0), ("one cluster", 1.0, 0.0, 0, 1.0), ("alone", 0.0, 0.0, 0, 1.0), ("alone", 1.0, 0.0, 1, 1.0)]
    rows += [("repeats", 0.0, 0.0, 0, 4.0), ("repeats", 3.0, 4.0, 1, 2.0), ("repeats", 3.0, 5.0, 1, 1.0), ("same place", 0.0, 0.0, 0, 2.0), ("same place", 0.0, 0.0, 1, 2.0)]
    points = spark.createDataFrame(rows, f"model string, {QS} double, {PS} double, cluster int, weight double")
    exact, got = silhouettes(points, 2), bounded_silhouettes(points, 2)
    for model, result in exact.items():
        assert got[model].silhouette == (None if result.silhouette is None else pytest.approx(result.silhouette, abs=1e-9))
    assert bounded_silhouettes(points.limit(0), 2) == {}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_models(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r.model: r for r in training_reports.silhouette_exact(spark, folder).collect()}
    for row in training_reports.silhouette_bounded(spark, folder).collect():
        assert row.rows == exact[row.model].rows
        assert np.isclose(row.silhouette, exact[row.model].silhouette, atol=row.error + 1e-9)
