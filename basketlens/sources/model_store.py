"""The model store: a shared standardiser, k-means centres and a registry.

A store is three small tables:

    scaler    feature string, mean double, scale double
    centers   model string, cluster int, center array<double>   ([quantity, price], standardised)
    registry  model string, data_size bigint, silhouette_score double, training_time timestamp

Their size is bounded by (models x clusters), never by the data, so scoring
loads them once on the driver and turns them into literals: every scoring job
is then a single projection that Catalyst constant-folds, with no join and no
shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.sources.commits import commit, current

SCALER_TABLE, CENTERS_TABLE, REGISTRY_TABLE = "scaler", "centers", "registry"


class ModelStoreError(RuntimeError):
    """The model store is missing or incomplete."""


@dataclass(frozen=True)
class Scaler:
    quantity_mean: float
    quantity_scale: float
    price_mean: float
    price_scale: float


@dataclass(frozen=True)
class ClusterModel:
    name: str
    centers: tuple  # ((cluster id, (quantity_scaled, price_scaled)), ...) sorted by id
    data_size: int | None = None
    silhouette_score: float | None = None
    training_time: object = None

    def center_of(self, cluster: int):
        return dict(self.centers)[cluster]


@dataclass(frozen=True)
class ModelStore:
    scaler: Scaler
    models: dict = field(default_factory=dict)  # name -> ClusterModel, in registry order

    def best(self) -> ClusterModel:
        return self.models[best_model_name(self.models.values())]

    def get(self, name: str) -> ClusterModel:
        if name == "best":
            return self.best()
        if name not in self.models:
            raise ModelStoreError(f"no stored model named {name!r}")
        return self.models[name]


def model_number(name: str) -> tuple:
    """Order key of a model name: model_2 before model_10; other names after, by text."""
    m = re.fullmatch(r"model_(\d+)", name)
    return (0, int(m.group(1)), name) if m else (1, 0, name)


def best_model_name(models) -> str:
    """Highest silhouette score wins; among equal scores the lowest model number.

    Models without a score are ignored; if none has one there is no best model.
    """
    scored = [m for m in models if m.silhouette_score is not None]
    if not scored:
        raise ModelStoreError("no stored model has a silhouette score")
    top = max(m.silhouette_score for m in scored)
    return min((m for m in scored if m.silhouette_score == top), key=lambda m: model_number(m.name)).name


def _store_rows(scaler: DataFrame, centers: DataFrame, registry: DataFrame) -> list:
    """The three tables as one small union, fetched with a single job; a model takes a few rows."""
    cols = ["_t", "_name", "_cluster", "_a", "_b", "_size", "_score", "_time"]

    def shaped(df: DataFrame, tag: str, name: str, cluster, a, b, size, score, time) -> DataFrame:
        return df.select(F.lit(tag), F.col(name), cluster, a, b, size, score, time).toDF(*cols)

    none = F.lit(None)
    parts = [
        shaped(scaler, "s", "feature", none.cast("int"), F.col("mean").cast("double"), F.col("scale").cast("double"),
               none.cast("long"), none.cast("double"), none.cast("timestamp")),
        shaped(centers, "c", "model", F.col("cluster").cast("int"),
               F.col("center")[0].cast("double"), F.col("center")[1].cast("double"),
               none.cast("long"), none.cast("double"), none.cast("timestamp")),
        shaped(registry, "r", "model", none.cast("int"), none.cast("double"), none.cast("double"),
               F.col("data_size").cast("long"), F.col("silhouette_score").cast("double"), F.col("training_time").cast("timestamp")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.collect()


def load_store(scaler: DataFrame, centers: DataFrame, registry: DataFrame) -> ModelStore:
    """Validate the three tables and load them for scoring.

    Fails when the scaler lacks quantity or price, or a registry model has no centres.
    """
    rows = _store_rows(scaler, centers, registry)
    feats = {r["_name"]: (r["_a"], r["_b"]) for r in rows if r["_t"] == "s"}
    for needed in ("quantity", "price"):
        if needed not in feats:
            raise ModelStoreError(f"the scaler has no {needed!r} feature")
    sc = Scaler(feats["quantity"][0], feats["quantity"][1], feats["price"][0], feats["price"][1])

    by_model: dict = {}
    for r in rows:
        if r["_t"] == "c":
            by_model.setdefault(r["_name"], {})[int(r["_cluster"])] = (float(r["_a"]), float(r["_b"]))

    models = {}
    for r in sorted((r for r in rows if r["_t"] == "r"), key=lambda r: model_number(r["_name"])):
        name = r["_name"]
        if name not in by_model:
            raise ModelStoreError(f"registry model {name!r} has no centres")
        models[name] = ClusterModel(
            name=name,
            centers=tuple(sorted(by_model[name].items())),
            data_size=r["_size"],
            silhouette_score=r["_score"],
            training_time=r["_time"],
        )
    return ModelStore(sc, models)


def read_store_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables of the current store, all from one save; fails if none was completed or a table is missing."""
    data = current(spark, folder.rstrip("/"))
    if data is None:
        raise ModelStoreError(f"no model store at {folder}")
    out = []
    for name, schema in ((SCALER_TABLE, schemas.SCALER), (CENTERS_TABLE, schemas.CENTERS), (REGISTRY_TABLE, schemas.REGISTRY)):
        try:
            df = spark.read.parquet(f"{data}/{name}")
        except AnalysisException as exc:
            raise ModelStoreError(f"model table {name!r} is missing at {data}") from exc
        out.append(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    return tuple(out)


def save_store(scaler: DataFrame, centers: DataFrame, registry: DataFrame, folder: str) -> None:
    """Replace the store by these three tables in one step.

    Readers see the old store until all three are written, also if a save fails halfway.
    """
    tables = {SCALER_TABLE: scaler, CENTERS_TABLE: centers, REGISTRY_TABLE: registry}
    commit({name: df.coalesce(1) for name, df in tables.items()}, folder.rstrip("/"))


def store_tables(spark: SparkSession, store: ModelStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A loaded store as the three tables again."""
    s = store.scaler
    scaler = spark.createDataFrame(
        [("quantity", s.quantity_mean, s.quantity_scale), ("price", s.price_mean, s.price_scale)], schemas.SCALER
    )
    centers = spark.createDataFrame(
        [(m.name, cid, [c[0], c[1]]) for m in store.models.values() for cid, c in m.centers], schemas.CENTERS
    )
    registry = spark.createDataFrame(
        [(m.name, m.data_size, m.silhouette_score, m.training_time) for m in store.models.values()], schemas.REGISTRY
    )
    return scaler, centers, registry
