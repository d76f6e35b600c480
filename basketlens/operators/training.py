"""Progressive training: one k-means model per nested slice of the landed history.

The landed lines are cleaned and scaled once (``prepare``): features picked
and coerced, outliers outside the quartile fences dropped, and a single
scaler fitted on the rows that remain. The kept rows are cut, in landing
order, into three nested slices: the first third, the first two thirds and
all rows (``slicing.slice_membership``, which orders only the rows of the
batches that straddle a slice boundary). Each slice with at least 3 rows gets
a k-means model (k = min(3, rows)) and its exact silhouette, computed from one
cached table of weighted distinct points per slice. The scaler, centres and
registry are then stored, replacing any earlier store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import features, kmeans, slicing
from basketlens.operators.silhouette import silhouettes
from basketlens.sources.model_store import ClusterModel, ModelStore, Scaler, read_store_tables, save_store, store_tables

ORDER_COLS = [f"_o{i}" for i in range(len(slicing.LANDING_ORDER))]


class EmptyTrainingData(RuntimeError):
    """There are no landed rows to train on."""


@dataclass(frozen=True)
class Prepared:
    kept: DataFrame  # kept rows: landing-order columns _o0.._o8, quantity, price (coerced)
    fences: features.Fences
    scaler: Scaler


def landing_ordered_points(landed: DataFrame) -> DataFrame:
    """Landing-order columns (_o0.._o8) plus the coerced (quantity, price) of every landed row."""
    present = [(c, o) for c, o in zip(slicing.LANDING_ORDER, ORDER_COLS) if c in landed.columns]
    feature_cols = []
    for feat in features.FEATURES:
        src = next((c for c in features.FEATURE_SOURCES[feat] if c in landed.columns), None)
        feature_cols.append((F.col(f"`{src}`") if src else F.lit(None).cast("double")).alias(feat))
    staged = landed.select(*[F.col(f"`{c}`").alias(o) for c, o in present], *feature_cols)
    return features.coerce_numeric(staged, keep=tuple(o for _, o in present))


def prepare(landed: DataFrame) -> Prepared:
    """Coerce, fence and scale once; returns the kept rows, the fences and the fitted scaler."""
    points = landing_ordered_points(landed)
    fences = features.fences_of(features.iqr_bounds(points))
    kept = features.iqr_filter(points, fences)
    scaler = features.scaler_of(features.scaler_stats(kept))
    return Prepared(kept, fences, scaler)


def numbered_slices(kept: DataFrame) -> tuple[DataFrame, int]:
    """Kept rows with ``position`` in landing order and ``first_slice``; also the row count n."""
    present = [c for c in ORDER_COLS if c in kept.columns]
    numbered = slicing.number_rows(kept, present, keep=["quantity", "price"])
    n = numbered.count()
    return slicing.prefix_slices(numbered, n), n


def sliced_points(kept: DataFrame) -> tuple[DataFrame, int]:
    """Kept rows' (quantity, price, row_hash, first_slice) without a global sort; also the row count n."""
    present = [c for c in ORDER_COLS if c in kept.columns]
    hashed = kept.withColumn("row_hash", F.xxhash64(*present, "quantity", "price"))
    return slicing.slice_membership(hashed, present, keep=["quantity", "price", "row_hash"])


def weighted_slices(sliced: DataFrame, scaler: Scaler) -> DataFrame:
    """Distinct standardised points per first slice with their row counts (cached, small)."""
    scaled = features.standardize(sliced, scaler, keep=("first_slice",))
    return scaled.groupBy("first_slice", kmeans.QS, kmeans.PS).agg(F.count(F.lit(1)).cast("double").alias(kmeans.W))


def slice_points(weighted: DataFrame, slice_no: int) -> DataFrame:
    """Weighted distinct points of nested slice ``slice_no`` (all rows with first_slice <= it)."""
    return (
        weighted.where(F.col("first_slice") <= slice_no)
        .groupBy(kmeans.QS, kmeans.PS)
        .agg(F.sum(kmeans.W).alias(kmeans.W))
    )


def train_progressive(
    landed: DataFrame,
    store_folder: str,
    k: int = 3,
    seed: int = 42,
    restarts: int = 10,
    max_iter: int = 300,
) -> ModelStore:
    """Fit, score and store one model per nested slice; returns the stored models.

    With fewer rows than the smallest slice needs, the store holds the scaler
    and no model.
    """
    if landed.isEmpty():
        raise EmptyTrainingData("no landed rows to train on")
    prepared = prepare(landed)
    sliced, n = sliced_points(prepared.kept)
    weighted = weighted_slices(sliced, prepared.scaler)
    return fit_slices(weighted, n, prepared.scaler, store_folder, k, seed, restarts, max_iter)


def fit_slices(
    weighted: DataFrame,
    n: int,
    scaler: Scaler,
    store_folder: str,
    k: int = 3,
    seed: int = 42,
    restarts: int = 10,
    max_iter: int = 300,
) -> ModelStore:
    """Fit, score and store the models of the slices of ``n`` rows, from their ``weighted`` distinct points."""
    spark = weighted.sparkSession
    weighted = weighted.cache()
    try:
        trained = [(i, name, size) for i, (name, size) in enumerate(slicing.slice_sizes(n), start=1)
                   if size >= slicing.MIN_SLICE_ROWS]
        parts = {name: slice_points(weighted, i) for i, name, _ in trained}
        wanted = {name: (parts[name], min(k, size)) for _, name, size in trained}
        fitted = kmeans.fit_many(wanted, seed=seed, restarts=restarts, max_iter=max_iter) if wanted else {}
        labelled = None
        for _, name, _ in trained:
            one = parts[name].select(
                F.lit(name).alias("model"), kmeans.QS, kmeans.PS,
                kmeans.nearest(F.col(kmeans.QS), F.col(kmeans.PS), fitted[name].centers).alias("cluster"), kmeans.W,
            )
            labelled = one if labelled is None else labelled.unionByName(one)
        scores = silhouettes(labelled, k) if labelled is not None else {}
    finally:
        weighted.unpersist()
    models = {}
    for _, name, size in trained:
        models[name] = ClusterModel(
            name=name,
            centers=fitted[name].centers,
            data_size=size,
            silhouette_score=scores[name].silhouette if name in scores else None,
            training_time=dt.datetime.now(dt.timezone.utc),
        )
    store = ModelStore(scaler, models)
    save_store(*store_tables(spark, store), store_folder)
    return store


def registry_of(spark, store_folder: str) -> DataFrame:
    return read_store_tables(spark, store_folder)[2]
