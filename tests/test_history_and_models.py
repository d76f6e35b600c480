"""The curated history across runs, scoring by a named model, and exact ranks of many values."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import features, scoring
from basketlens.plans import scoring_reports
from basketlens.schemas import LANDED
from basketlens.session import fresh_folder
from basketlens.streaming import history


def test_later_batches_are_taken_in_once(spark, odd):
    landed = spark.read.parquet(f"{odd}/landed_batches.parquet")
    source, curated, at_once = (fresh_folder(spark, f"test-{n}") for n in ("batches", "curated", "at-once"))
    early = F.pmod(F.xxhash64("InvoiceNo", "StockCode", "processed_time"), F.lit(2)) == 0

    def take_in(folder):
        history.take_in(spark.readStream.schema(LANDED).parquet(source), folder)

    landed.where(early).write.parquet(source)
    take_in(curated)
    landed.where(~early).write.mode("append").parquet(source)
    take_in(curated)
    take_in(curated)  # no new batch
    take_in(at_once)
    table, expected = history.read_history(spark, curated), history.read_history(spark, at_once)
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    bad = history.read_quarantine(spark, curated)
    assert bad.where("reason IS NULL").count() == 0
    assert table.agg(F.sum("copies")).first()[0] + bad.count() == landed.count()


def test_a_crash_between_the_tables_loses_and_doubles_nothing(spark, odd, monkeypatch):
    landed = spark.read.parquet(f"{odd}/landed_batches.parquet")
    source, folder = fresh_folder(spark, "test-source"), fresh_folder(spark, "test-crash")
    landed.write.parquet(source)
    monkeypatch.setattr(history, "LINES_PER_FILE", 100)

    def take_in():
        history.take_in(spark.readStream.schema(LANDED).parquet(source), folder)

    def half_done(tables, *where):
        tables["lines"].write.parquet(f"{folder}/data/half-done/lines")
        raise RuntimeError("made to fail")

    with monkeypatch.context() as broken:
        broken.setattr(history, "commit", half_done)
        with pytest.raises(Exception, match="made to fail"):
            take_in()
    assert history.read_history(spark, folder).count() == 0
    take_in()
    counted = history.read_history(spark, folder).agg(F.sum("copies")).first()[0] + history.read_quarantine(spark, folder).count()
    assert counted == landed.count()


def test_requests_choose_their_model(spark, sf001):
    store = scoring_reports.stored_model(spark, sf001)
    # Requests made up for the test.
    point = {"quantity": 12, "price": 3.5}
    asked = [*store.models, "best", None, "Best", "model_99", 1]
    bodies = [(i, json.dumps({**point, "model": m})) for i, m in enumerate(asked)] + [(90, json.dumps(point)), (91, '{"quantity": "x", "price": 1}')]
    requests = spark.createDataFrame(bodies, "request_id long, body string")
    validated = scoring.validate_requests(requests, with_model=True)
    got = {r["request_id"]: r for r in scoring.lifetime_value_by_named_model(validated, store, ["request_id"]).collect()}
    best = store.best().name
    used = [got[i]["model_used"] for i in range(len(asked))]
    assert used == [*store.models, best, best, None, None, None]
    assert got[90]["model_used"] == best and got[91]["error"]
    for row in got.values():
        if row["error"]:
            assert all(v is None for c, v in row.asDict().items() if c not in ("request_id", "error"))
            continue
        model = store.models[row["model_used"]]
        q = (12 - store.scaler.quantity_mean) / store.scaler.quantity_scale
        p = (3.5 - store.scaler.price_mean) / store.scaler.price_scale
        nearest = min(model.centers, key=lambda c: ((c[1][0] - q) ** 2 + (c[1][1] - p) ** 2, c[0]))
        assert (row["customer_cluster"], tuple(row["cluster_center"])) == nearest
        assert row["confidence"] == model.silhouette_score


def test_quartiles_of_many_distinct_values(spark):
    points = spark.range(300_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / 7).alias("quantity"), F.when(F.col("id") % 3 == 0, 1.0).otherwise(2.0).alias("price")
    ).persist()
    values = points.toPandas()
    rows, got = features.exact_quantiles(points)
    assert rows == 300_000
    for (feat, fraction), value in got.items():
        assert np.isclose(value, np.quantile(values[feat], fraction), rtol=1e-14)
    points.unpersist()
