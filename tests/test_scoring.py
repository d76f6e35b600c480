"""Request validation, the model store, and the shape of the scoring plans."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketlens.operators import scoring
from basketlens.plans import scoring_reports as sr
from basketlens.session import fresh_folder
from basketlens.sources.model_store import (
    ModelStoreError, load_store, read_store_tables, save_store, store_tables,
)


def test_validation_cases(spark):
    # Made-up request bodies.
    bodies = [
        '{"quantity": 5, "price": 10.5}', '{"price": 3, "quantity": "\\t 7 \\n"}', '{"quantity": 1, "quantity": 10, "price": 2}',
        '{\n  "price": 2.0,\n  "quantity": -3\n}', '{"quantity": 2, "price": 1, "extra": [1]}',
        None, "", "quantity=2&price=3", '{"Quantity": 2, "Price": 3}', '{"price": 3}', '{"quantity": null, "price": 1}',
        '{"quantity": "abc", "price": 1}', '{"quantity": NaN, "price": 1}', '{"quantity": 1e400, "price": 1}', "[1, 2]",
        '{"quantity": "1d", "price": 1}',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r["request_id"]: r for r in scoring.validate_requests(df).collect()}
    assert [(got[i]["quantity"], got[i]["price"]) for i in range(5)] == [(5.0, 10.5), (7.0, 3.0), (10.0, 2.0), (-3.0, 2.0), (2.0, 1.0)]
    assert all(got[i]["error"] is None for i in range(5))
    for i in range(5, len(bodies)):
        assert got[i]["error"] is not None and got[i]["quantity"] is None and got[i]["price"] is None, bodies[i]


def reference_valid(body):
    """Plain-Python check of one body: (quantity, price) or None."""
    import math
    import re

    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for key in ("quantity", "price"):
        v = obj.get(key)
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, str):
            t = v.strip()
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
                return None
            v = float(t)
        if not isinstance(v, (int, float)) or not math.isfinite(float(v)):
            return None
        out.append(float(v))
    return tuple(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    table = pq.read_table(f"{folder}/scoring_requests.parquet").to_pylist()
    expected = {r["request_id"]: reference_valid(r["body"]) for r in table}
    got = {r["request_id"]: (None if r["error"] else (r["quantity"], r["price"])) for r in sr.validate_items(spark, folder).collect()}
    assert got == expected


def test_store_round_trip_and_failures(spark, sf001):
    store = sr.stored_model(spark, sf001)
    folder = fresh_folder(spark, "test-store")
    save_store(*store_tables(spark, store), folder)
    again = load_store(*read_store_tables(spark, folder))
    assert again == store
    with pytest.raises(ModelStoreError):
        read_store_tables(spark, fresh_folder(spark, "missing-store"))
    scaler, centers, registry = store_tables(spark, store)
    with pytest.raises(ModelStoreError):
        load_store(scaler.where("feature = 'price'"), centers, registry)
    with pytest.raises(ModelStoreError):
        load_store(scaler, centers.where("model <> 'model_2'"), registry)


def test_best_model_ties_and_missing_scores(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    reg = spark.createDataFrame(
        [("model_3", 10, 0.5, t), ("model_2", 10, 0.5, t), ("model_10", 10, 0.5, t), ("model_1", 10, None, t)],
        "model string, data_size long, silhouette_score double, training_time timestamp",
    )
    assert sr.best_model_of(reg).collect()[0]["model"] == "model_2"
    info = {r["model"]: r["is_best"] for r in sr.models_info_of(reg).collect()}
    assert info == {"model_1": False, "model_2": True, "model_3": False, "model_10": False}
    none = reg.withColumn("silhouette_score", F.lit(None).cast("double"))
    with pytest.raises(Exception):
        sr.best_model_of(none).collect()


def _plan(df, mode: str = "formatted") -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_scoring_is_one_projection(spark, sf001):
    plan = _plan(sr.customer_lifetime_value(spark, sf001))
    assert "Exchange" not in plan and "EvalPython" not in plan and "Join" not in plan
    assert "ReadSchema: struct<request_id:bigint,body:string>" in plan


def test_grouped_reports_aggregate_partially(spark, sf001):
    from basketlens.plans import landed_reports as lr

    plan = _plan(lr.spend_tier_summary(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_every_request_scored_once(spark, sf001):
    n = spark.read.parquet(f"{sf001}/scoring_requests.parquet").count()
    for report in (sr.recommend_products, sr.customer_segment, sr.customer_lifetime_value):
        df = report(spark, sf001)
        assert df.count() == n == df.select("request_id").distinct().count()
        assert df.where(F.col("error").isNotNull() & F.col("customer_cluster").isNotNull()).count() == 0
    pc = sr.predict_cluster(spark, sf001)
    assert {r[0] for r in pc.select("requested").distinct().collect()} == {"model_1", "model_2", "model_3", "best"}
    best = pc.where("requested = 'best'").select("request_id", "cluster")
    assigned = sr.assign_cluster(spark, sf001).select("request_id", F.col("customer_cluster").alias("cluster"))
    assert best.exceptAll(assigned).count() == 0 and assigned.exceptAll(best).count() == 0


def test_missing_table_fails(spark):
    from basketlens.tables import read_table

    with pytest.raises(AnalysisException):
        read_table(spark, fresh_folder(spark, "empty"), "model_scaler")


def test_numbering_never_gathers_rows_in_one_task(spark, sf001):
    from basketlens.plans import training_reports as tr

    plan = _plan(tr.prefix_slices(spark, sf001), "simple")
    # The only single-partition step is the running total over one count per partition.
    assert plan.count("Exchange SinglePartition") == 1
    single = plan.index("Exchange SinglePartition")
    assert "HashAggregate" in plan[single:] and "_part" in plan[single:]
    assert "EvalPython" not in plan


def test_command_line_runs_a_job(spark, sf001):
    from basketlens.__main__ import jobs, main

    names = jobs()
    assert {"customer_lifetime_value", "train_progressive", "stream_ingest", "spend_tier_summary"} <= set(names)
    out = fresh_folder(spark, "test-cli")
    assert main(["spend_tier_summary", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["no_such_job", sf001, out]) == 2
