"""Input that only looks valid, and training data that is too small. All texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.functions.rounding import round_money
from basketlens.functions.strict_json import parse_object
from basketlens.operators.scoring import validate_requests
from basketlens.operators.sheet import normalize_transactions
from basketlens.operators.training import train_progressive
from basketlens.plans.scoring_reports import models_info_of
from basketlens.session import fresh_folder
from basketlens.sources.messages import decode


def test_request_bodies_must_be_one_json_object(spark):
    good = '{"quantity": 5, "price": "2.5"}'
    bad = [good + " junk", good + good, good[:-1], "{'quantity': 5, 'price': 2}", '{"quantity": NaN, "price": 2}', '{"quantity": "NaN", "price": 2}', "5", ""]
    rows = spark.createDataFrame(list(enumerate([good, *bad])), "request_id long, body string")
    got = {r.request_id: r for r in validate_requests(rows).collect()}
    assert (got[0].quantity, got[0].price, got[0].error) == (5.0, 2.5, None)
    assert all(got[i].error and got[i].quantity is None for i in range(1, len(bad) + 1))


def test_messages_must_be_one_json_object(spark):
    good = '{"InvoiceNo": 7, "Quantity": "3", "UnitPrice": 1.5}'
    values = [good, good + " x", good + good, good[:-2], '{"UnitPrice": "NaN"}', None]
    rows = spark.createDataFrame([(0, i, v and bytearray(v, "utf-8")) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = [(r.InvoiceNo, r.Quantity, str(r.UnitPrice)) for r in decode(rows).orderBy("offset").collect()]
    assert got == [("7", None, "1.5"), *[(None, None, "None")] * 3, (None, None, "nan"), (None, None, "None")]


def test_number_text_and_large_quantities(spark):
    ids = [12345678.5, 0.0005, 1e18, 40517.0]
    sheet = spark.createDataFrame([("1", 3e9, i) for i in ids], "InvoiceNo string, Quantity double, CustomerID double")
    got = [(r.Quantity, r.CustomerID) for r in normalize_transactions(sheet).collect()]
    assert got == [(None, t) for t in ("12345678.5", "0.0005", "1000000000000000000", "40517")]


def test_money_is_rounded_up_to_the_last_exact_cent(spark):
    values = [45035996273705.055, 12345678901234.565, 70000000000000.13, 99999999999999.99]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_money(F.col("x")).alias("r")).collect()
    assert [r.r for r in rows] == [round(r.x, 2) for r in rows]


@pytest.mark.parametrize("rows", [1, 2, 8])
def test_training_on_few_rows(spark, rows):
    at = dt.datetime(2026, 1, 1)
    landed = spark.createDataFrame(
        [(str(i), "a", "b", i + 1, "2026-01-01 00:00:00", 1.5 * i + 1, "1.0", "x", at) for i in range(rows)],
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, CustomerID string, Country string, processed_time timestamp",
    )
    store = train_progressive(landed, fresh_folder(spark, "small-store"), restarts=2)
    assert bool(store.models) == (rows >= 3)


def test_models_without_scores_are_not_best(spark):
    registry = spark.createDataFrame([("model_1", 5, None, None)], "model string, data_size long, silhouette_score double, training_time timestamp")
    assert [r.is_best for r in models_info_of(registry).collect()] == [False]


def test_text_that_breaks_out_of_its_place_is_no_object(spark):
    # Bodies made up for the test: each is more or less than one JSON object.
    one = '{"quantity":1,"price":2}'
    bodies = [
        f'{one}],"end":1,"v":[{{"quantity":3,"price":4}}',
        f'{one}],"end":1}}',
        f'{one},"v":[{one}],"end":1}}',
        f'{one},"v":{one}',
        f"{one},{one}",
        f"{one} {one}",
        f"[{one}]",
        f"{one}]",
        "",
        one,
        f" {one}\n",
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    got = rows.select("id", parse_object(F.col("body"), "quantity double, price double").alias("x")).orderBy("id").collect()
    assert [r.x is not None for r in got] == [False] * 9 + [True] * 2
    assert tuple(got[-1].x) == (1.0, 2.0)
