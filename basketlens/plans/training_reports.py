"""Feature, slicing, clustering and training jobs over the landed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators import customers, features, kmeans, scoring, slicing, training
from basketlens.operators.silhouette import SAMPLE_ROWS, SilhouetteResult, silhouettes
from basketlens.operators.silhouette_grid import bounded_silhouettes
from basketlens.plans.scoring_reports import KEYS, stored_model, validated_requests
from basketlens.session import fresh_folder, stored
from basketlens.sources.model_store import load_store, model_number, read_store_tables, save_store
from basketlens.streaming import training_counts
from basketlens.tables import read_table, stream_table


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_batches")


def _points(spark, folder) -> DataFrame:
    return features.training_points(_landed(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.select_features(_landed(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return _points(spark, folder)


def iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return features.iqr_bounds(_points(spark, folder), exact=True)


def iqr_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    return features.iqr_bounds(_points(spark, folder), exact=False)


def _fenced(spark, folder):
    points = _points(spark, folder)
    return points, features.fences_of(features.iqr_bounds(points))


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    points, fences = _fenced(spark, folder)
    return features.iqr_filter(points, fences)


def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    points, fences = _fenced(spark, folder)
    return features.outlier_summary(points, fences)


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    points, fences = _fenced(spark, folder)
    return features.scaler_stats(features.iqr_filter(points, fences))


def prepare_features(spark: SparkSession, folder: str, store_folder: str | None = None) -> DataFrame:
    """Standardised kept rows; the fitted scaler is stored for scoring, as a model store without models.

    ``store_folder`` names the store; by default a new one is made.
    """
    points, fences = _fenced(spark, folder)
    kept = features.iqr_filter(points, fences)
    stats = features.scaler_stats(kept)
    no_models = [spark.createDataFrame([], schema) for schema in (schemas.CENTERS, schemas.REGISTRY)]
    save_store(stats, *no_models, store_folder or fresh_folder(spark, "model-store"))
    return features.standardize(kept, features.scaler_of(stats))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return features.dataset_profile(_landed(spark, folder))


def prefix_slices(spark: SparkSession, folder: str) -> DataFrame:
    prepared = training.prepare(_landed(spark, folder))
    sliced, _ = training.numbered_slices(prepared.kept)
    return sliced.select("position", "quantity", "price", "first_slice")


def slice_guard(spark: SparkSession, folder: str) -> DataFrame:
    prepared = training.prepare(_landed(spark, folder))
    return slicing.slice_guard(prepared.kept.agg(F.count(F.lit(1)).alias("n")))


def _prepared_scaled(spark, folder):
    prepared = training.prepare(_landed(spark, folder))
    return features.standardize(prepared.kept, prepared.scaler)


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    points = stored(_prepared_scaled(spark, folder), "training-points")
    rows = points.count()
    fitted = kmeans.fit(points, k=min(3, rows), seed=42, restarts=10, max_iter=300)
    return kmeans.fit_report(points, fitted)


def kmeans_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    points = _prepared_scaled(spark, folder)
    start = stored_model(spark, folder).get("model_3").centers
    centers, members = kmeans.fixed_start(points, start, iterations=20, decimals=6)
    return spark.createDataFrame(
        [(cid, [cq, cp], members.get(cid, 0)) for cid, (cq, cp) in centers],
        "cluster int, center array<double>, members bigint",
    )


def _silhouette_results(spark, folder, sample_rows=None, score=silhouettes):
    """Silhouette of each stored model over its slice (slice i for model_i, all rows for other names), all models in one pass.

    Points are standardised with the stored scaler. The exact score works on
    weighted distinct points per slice; the sampled one on rows.
    """
    store = stored_model(spark, folder)
    numbers = {name: model_number(name)[1] or 3 for name in store.models}
    prepared = training.prepare(_landed(spark, folder))
    sliced, _ = training.sliced_points(prepared.kept)
    if sample_rows is None:
        weighted = training.weighted_slices(sliced, store.scaler).cache()
        slices = {i: training.slice_points(weighted, i) for i in numbers.values()}
        extra = [kmeans.W]
    else:
        scaled = features.standardize(sliced, store.scaler, keep=("first_slice", "row_hash"))
        slices = {i: scaled.where(F.col("first_slice") <= i) for i in numbers.values()}
        extra = ["row_hash"]
    labelled = None
    for name, i in numbers.items():
        one = slices[i].select(
            F.lit(name).alias("model"), kmeans.QS, kmeans.PS,
            kmeans.nearest(F.col(kmeans.QS), F.col(kmeans.PS), store.models[name].centers).alias("cluster"), *extra,
        )
        labelled = one if labelled is None else labelled.unionByName(one)
    k = max(c for m in store.models.values() for c, _ in m.centers) + 1
    res = score(labelled, k) if sample_rows is None else score(labelled, k, sample_rows=sample_rows)
    if sample_rows is None:
        weighted.unpersist()
    return [res.get(name, SilhouetteResult(name, 0, 0, None)) for name in store.models]


def _silhouettes(spark, folder, sample_rows=None):
    """(model, rows, scored rows, silhouette) of each stored model."""
    return [(r.model, r.rows, r.scored_rows, r.silhouette) for r in _silhouette_results(spark, folder, sample_rows)]


def silhouette_exact(spark: SparkSession, folder: str) -> DataFrame:
    rows = [(model, rows, value) for model, rows, _, value in _silhouettes(spark, folder)]
    return spark.createDataFrame(rows, "model string, rows bigint, silhouette double")


def silhouette_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of each stored model to within ``error``, without comparing all pairs of points."""
    rows = [(r.model, r.rows, r.silhouette, r.error) for r in _silhouette_results(spark, folder, score=bounded_silhouettes)]
    return spark.createDataFrame(rows, "model string, rows bigint, silhouette double, error double")


def silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    return spark.createDataFrame(_silhouettes(spark, folder, SAMPLE_ROWS), "model string, rows bigint, sample_rows bigint, silhouette double")


def train_progressive(spark: SparkSession, folder: str) -> DataFrame:
    """Train into a fresh model store and return its registry."""
    store_folder = fresh_folder(spark, "model-store")
    training.train_progressive(_landed(spark, folder), store_folder)
    return training.registry_of(spark, store_folder)


def train_from_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values of the landed batches as a stream, train from the counts alone and return the registry."""
    counts, store_folder = fresh_folder(spark, "training-counts"), fresh_folder(spark, "model-store")
    training_counts.take_in(stream_table(spark, folder, "landed_batches", schemas.LANDED), counts)
    training_counts.retrain(_landed(spark, folder), counts, store_folder)
    return training.registry_of(spark, store_folder)


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Check and save the model tables into a model folder; the registry read back with centre counts."""
    scaler = read_table(spark, folder, "model_scaler")
    centers = read_table(spark, folder, "model_centers")
    registry = read_table(spark, folder, "model_registry")
    load_store(scaler, centers, registry)  # fails on an incomplete store
    store_folder = fresh_folder(spark, "model-store")
    save_store(scaler, centers, registry, store_folder)
    _, saved_centers, saved_registry = read_store_tables(spark, store_folder)
    counts = saved_centers.groupBy("model").agg(F.count(F.lit(1)).cast("int").alias("clusters"))
    return saved_registry.join(counts, "model", "left").select(
        "model", "data_size", "silhouette_score", "training_time", F.coalesce("clusters", F.lit(0)).alias("clusters")
    )


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with its cluster, found over what customers bought; the fitted model is stored."""
    return customers.segment_customers(_landed(spark, folder), fresh_folder(spark, "customer-model"))


def retrain_and_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the three models on the landed history, then score every request with the new best model."""
    store_folder = fresh_folder(spark, "model-store")
    training.train_progressive(_landed(spark, folder), store_folder)
    store = load_store(*read_store_tables(spark, store_folder))
    return scoring.customer_lifetime_value(validated_requests(spark, folder), store, KEYS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state what the reports return.

# Coerced features: null and NaN become 0 (the landed columns are already numeric).
TRAINING_POINTS_SQL = """
points AS (
  SELECT coalesce(CASE WHEN CAST(CAST(Quantity AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(Quantity AS DOUBLE) END, 0e0) AS quantity,
         coalesce(CASE WHEN CAST(UnitPrice AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE UnitPrice END, 0e0) AS price,
         processed_time, InvoiceNo, StockCode, Description, Quantity AS o_quantity, InvoiceDate,
         UnitPrice AS o_price, CustomerID, Country
  FROM landed_batches
), quartiles AS (
  SELECT count(*) AS n,
         quantile_cont(quantity, 0.25) AS qq1, quantile_cont(quantity, 0.75) AS qq3,
         quantile_cont(price, 0.25) AS pq1, quantile_cont(price, 0.75) AS pq3
  FROM points
), fences AS (
  SELECT *, qq1 - 1.5e0 * (qq3 - qq1) AS qlow, qq3 + 1.5e0 * (qq3 - qq1) AS qhigh,
         pq1 - 1.5e0 * (pq3 - pq1) AS plow, pq3 + 1.5e0 * (pq3 - pq1) AS phigh
  FROM quartiles
), kept AS (
  SELECT points.* FROM points, fences
  WHERE quantity BETWEEN qlow AND qhigh AND price BETWEEN plow AND phigh
), scaler AS (
  SELECT avg(quantity) AS qm, CASE WHEN stddev_pop(quantity) = 0 THEN 1e0 ELSE stddev_pop(quantity) END AS qsd,
         avg(price) AS pm, CASE WHEN stddev_pop(price) = 0 THEN 1e0 ELSE stddev_pop(price) END AS psd
  FROM kept
)"""

SELECT_FEATURES_SQL = "SELECT Quantity AS quantity, UnitPrice AS price FROM landed_batches"

COERCE_NUMERIC_SQL = f"WITH {TRAINING_POINTS_SQL} SELECT quantity, price FROM points"

IQR_BOUNDS_SQL = f"""WITH {TRAINING_POINTS_SQL}
SELECT 'quantity' AS feature, n AS rows, qq1 AS q1, qq3 AS q3, qlow AS low, qhigh AS high FROM fences
UNION ALL
SELECT 'price', n, pq1, pq3, plow, phigh FROM fences"""

IQR_FILTER_SQL = f"WITH {TRAINING_POINTS_SQL} SELECT quantity, price FROM kept"

OUTLIER_SUMMARY_SQL = f"""WITH {TRAINING_POINTS_SQL}
SELECT 'quantity' AS feature, qlow AS low, qhigh AS high,
       (SELECT count(*) FROM points WHERE quantity < qlow) AS below,
       (SELECT count(*) FROM points WHERE quantity > qhigh) AS above,
       (SELECT count(*) FROM kept) AS kept
FROM fences
UNION ALL
SELECT 'price', plow, phigh,
       (SELECT count(*) FROM points WHERE price < plow),
       (SELECT count(*) FROM points WHERE price > phigh),
       (SELECT count(*) FROM kept)
FROM fences"""

SCALER_FIT_SQL = f"""WITH {TRAINING_POINTS_SQL}
SELECT 'quantity' AS feature, qm AS mean, qsd AS scale FROM scaler
UNION ALL SELECT 'price', pm, psd FROM scaler"""

PREPARE_FEATURES_SQL = f"""WITH {TRAINING_POINTS_SQL}
SELECT (quantity - qm) / qsd AS quantity_scaled, (price - pm) / psd AS price_scaled FROM kept, scaler"""

DATASET_PROFILE_SQL = """SELECT count(*) AS row_count,
  ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country',
   'processed_time'] AS column_names,
  count(*) = 0 AS is_empty
FROM landed_batches"""

# Landing order: batch time, then every field ascending, nulls first.
LANDING_POSITIONS_SQL = f"""{TRAINING_POINTS_SQL}, numbered AS (
  SELECT row_number() OVER (ORDER BY processed_time NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST,
           Description NULLS FIRST, o_quantity NULLS FIRST, InvoiceDate NULLS FIRST, o_price NULLS FIRST,
           CustomerID NULLS FIRST, Country NULLS FIRST) - 1 AS position,
         quantity, price, count(*) OVER () AS n
  FROM kept
), sliced AS (
  SELECT position, quantity, price,
         CAST(CASE WHEN position < n // 3 THEN 1 WHEN position < 2 * (n // 3) THEN 2 ELSE 3 END AS INTEGER) AS first_slice
  FROM numbered
)"""

PREFIX_SLICES_SQL = f"WITH {LANDING_POSITIONS_SQL} SELECT position, quantity, price, first_slice FROM sliced"

SLICE_GUARD_SQL = f"""WITH {TRAINING_POINTS_SQL}, sizes AS (
  SELECT 'model_1' AS model, (SELECT count(*) FROM kept) // 3 AS data_size
  UNION ALL SELECT 'model_2', 2 * ((SELECT count(*) FROM kept) // 3)
  UNION ALL SELECT 'model_3', (SELECT count(*) FROM kept)
)
SELECT model, data_size, data_size >= 3 AS trained,
       CAST(CASE WHEN data_size >= 3 THEN least(3, data_size) END AS INTEGER) AS clusters
FROM sizes"""

# Exact silhouette of each stored model over its slice, by brute force over all pairs.
SILHOUETTE_SQL = f"""WITH {LANDING_POSITIONS_SQL}, sc AS (
  SELECT max(mean) FILTER (WHERE feature = 'quantity') AS qm2, max(scale) FILTER (WHERE feature = 'quantity') AS qsd2,
         max(mean) FILTER (WHERE feature = 'price') AS pm2, max(scale) FILTER (WHERE feature = 'price') AS psd2
  FROM model_scaler
), models AS (
  SELECT DISTINCT model, CAST(regexp_extract(model, '([0-9]+)$', 1) AS INTEGER) AS slice FROM model_registry
), cen AS (SELECT DISTINCT model, cluster, center[1] AS cq, center[2] AS cp FROM model_centers
), pts AS (
  SELECT m.model, s.position, (s.quantity - qm2) / qsd2 AS x, (s.price - pm2) / psd2 AS y
  FROM sliced s, sc, models m WHERE s.first_slice <= m.slice
), lab AS (
  SELECT pts.model, position, x, y,
         first(cen.cluster ORDER BY (x - cq) * (x - cq) + (y - cp) * (y - cp), cen.cluster) AS c
  FROM pts JOIN cen ON pts.model = cen.model GROUP BY ALL
), sizes AS (SELECT model, c, count(*) AS nc FROM lab GROUP BY ALL
), dist AS (
  SELECT a.model, a.position, a.c AS ca, b.c AS cb,
         sum(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS d
  FROM lab a JOIN lab b ON a.model = b.model GROUP BY ALL
), per_point AS (
  SELECT dist.model, dist.position,
         max(CASE WHEN ca = cb THEN CASE WHEN nc > 1 THEN d / (nc - 1) END END) AS a,
         min(CASE WHEN ca <> cb THEN d / nc END) AS b,
         max(CASE WHEN ca = cb THEN nc END) AS own
  FROM dist JOIN sizes ON sizes.model = dist.model AND sizes.c = dist.cb GROUP BY ALL
), s AS (
  SELECT model, position,
         CASE WHEN own <= 1 THEN 0e0 WHEN greatest(a, b) = 0 THEN 0e0 ELSE (b - a) / greatest(a, b) END AS s
  FROM per_point
)
SELECT model, count(*) AS rows,
       CASE WHEN (SELECT count(*) FROM sizes z WHERE z.model = s.model) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM s GROUP BY model"""
