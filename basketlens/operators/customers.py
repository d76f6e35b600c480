"""Whole customers, described by what they bought and clustered like purchases.

A customer's lines are first added up to one row, so everything after that
grows with customers, not lines. Their points hardly ever repeat; see
``kmeans.fit_summarised`` for how they are clustered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.totals import exact_total
from basketlens.operators import features, kmeans
from basketlens.session import stored
from basketlens.sources.model_store import save_store
from basketlens.streaming.history import finite

MODEL = "customers"


def customer_purchases(landed: DataFrame) -> DataFrame:
    """Purchase lines of known customers, with ``customer_id``: ids that differ by a trailing '.0' are one customer."""
    bought = (F.col("CustomerID") != "") & (F.col("Quantity") > 0) & finite(F.col("UnitPrice"))
    return landed.where(bought).withColumn("customer_id", F.regexp_replace("CustomerID", r"\.0\z", ""))


def customer_features(landed: DataFrame) -> DataFrame:
    """One row per customer: units bought (``quantity``) and what a unit cost on average (``price``)."""
    lines = customer_purchases(landed)
    totals = lines.groupBy("customer_id").agg(F.sum("Quantity").alias("quantity"), exact_total(F.col("Quantity") * F.col("UnitPrice")).alias("value"))
    return totals.select("customer_id", "quantity", (F.col("value") / F.col("quantity")).alias("price"))


def segment_customers(landed: DataFrame, store_folder: str, k: int = 3, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Each customer's features, whether it was trained on, and its cluster.

    The trainer's steps over customers: fences, standardiser, k-means. Customers
    outside the fences get the nearest centre too. The standardiser and the
    centres are stored as a model store, to score later customers with.
    """
    spark = landed.sparkSession
    customers = stored(customer_features(landed), "customers")
    fences = features.fences_of(features.iqr_bounds(customers))
    inside = features.inside_fences(fences)
    training = customers.where(inside)
    stats = features.scaler_stats(training)
    size = training.count()
    if not size:
        return customers.select("customer_id", "quantity", "price", F.lit(False).alias("in_training"), F.lit(None).cast("int").alias("customer_cluster"))
    scaler = features.scaler_of(stats)
    fitted = kmeans.fit_summarised(features.standardize(training, scaler), min(k, size), seed, restarts)
    centers = spark.createDataFrame([(MODEL, c, list(center)) for c, center in fitted.centers], schemas.CENTERS)
    registry = spark.range(1).select(F.lit(MODEL).alias("model"), F.lit(size).cast("long").alias("data_size"), F.lit(None).cast("double").alias("silhouette_score"), F.current_timestamp().alias("training_time"))
    save_store(stats, centers, registry, store_folder)
    placed = features.standardize(customers, scaler, keep=("customer_id", "quantity", "price", inside.alias("in_training")))
    cluster = kmeans.nearest(F.col(kmeans.QS), F.col(kmeans.PS), fitted.centers)
    return placed.select("customer_id", "quantity", "price", "in_training", cluster.alias("customer_cluster"))
