"""Totals and scores of running streams, and tables that are committed together."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.plans import streaming_jobs
from basketlens.schemas import MESSAGE, MODEL_RELEASE, SCORING_REQUEST
from basketlens.session import fresh_folder
from basketlens.sources import commits
from basketlens.sources.model_store import load_store, read_store_tables, save_store, store_tables
from basketlens.plans.scoring_reports import stored_model
from basketlens.streaming import releases, sales
from tests.support import assert_same_rows

UTC = dt.timezone.utc


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_live_sales_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(streaming_jobs.live_sales(spark, folder), streaming_jobs.LIVE_SALES_SQL, folder, digits=9)


def test_totals_are_equal_for_any_batches_order_and_restart(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/retail_messages.parquet")
    expected = sorted(map(str, sales.hourly_sales(messages).collect()))
    for order in ("offset", "timestamp", "value"):
        work = fresh_folder(spark, f"test-totals-{order}")
        totals, source = f"{work}/totals", f"{work}/source"
        parts = messages.withColumn("part", F.ntile(4).over(Window.orderBy(order)))

        def arrive(*numbers):
            for number in numbers:
                parts.where(F.col("part") == number).drop("part").coalesce(1).write.mode("append").parquet(source)

        def take_in():
            stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(source)
            sales.start_totals(stream, totals, f"{work}/checkpoint", trigger=None).awaitTermination()

        arrive(3, 1)
        take_in()
        assert 0 < sales.read_totals(spark, totals).agg(F.sum("lines")).first()[0] < messages.count()
        arrive(4, 2)
        take_in()
        take_in()  # a restart without new messages
        assert sorted(map(str, sales.read_totals(spark, totals).collect())) == expected


def test_totals_before_the_first_batch_are_empty(spark):
    assert sales.read_totals(spark, fresh_folder(spark, "no-totals")).count() == 0


def release(number: int, at: dt.datetime, centers, scale: float = 2.0):
    return (number, at, f"model_{number}", 0.5, 1.0, scale, 3.0, 4.0, centers)


def test_new_releases_take_over_while_the_stream_runs(spark):
    # Releases and requests made up for the test.
    start = dt.datetime(2026, 5, 1, tzinfo=UTC)
    work = fresh_folder(spark, "test-releases")
    log, source, out = f"{work}/log", f"{work}/source", f"{work}/out"
    centers = [[0.0, 0.0], [5.0, 5.0]]

    def released(*rows):
        spark.createDataFrame(rows, MODEL_RELEASE).coalesce(1).write.mode("append").parquet(log)

    def asked(*rows):
        spark.createDataFrame(rows, SCORING_REQUEST).coalesce(1).write.mode("append").parquet(source)

    def body(quantity, price):
        return json.dumps({"quantity": quantity, "price": price})

    hour = dt.timedelta(hours=1)
    released(release(1, start, centers), release(2, start, centers), release(3, start + hour, [[0.0, None]]), release(4, start + hour, centers, 0.0))
    asked((1, start - hour, body(1, 1)), (2, start, body(1, 3)), (3, start + 2 * hour, body("x", 1)))
    stream = spark.readStream.schema(SCORING_REQUEST).parquet(source)
    query = releases.start_scoring(stream, lambda: spark.read.schema(MODEL_RELEASE).parquet(log), out, f"{work}/checkpoint", trigger="1 second")
    query.processAllAvailable()
    released(release(5, start + 3 * hour, centers))
    asked((4, start + 2 * hour, body(40, 90)), (5, start + 4 * hour, body(11, 23)))
    query.processAllAvailable()
    query.stop()
    got = {r.request_id: r for r in releases.read_scores(spark, out).collect()}
    assert {i: r.release for i, r in got.items()} == {1: None, 2: 2, 3: None, 4: 2, 5: 5}
    assert {i for i, r in got.items() if r.error} == {1, 3}
    assert (got[2].customer_cluster, got[4].customer_cluster, got[5].model_used) == (0, 1, "model_5")
    assert (got[5].current_purchase_value, got[5].confidence) == (253.0, 0.5)


def test_every_request_has_the_latest_usable_release(spark, sf001):
    def fine(r):
        numbers = [r.quantity_mean, r.quantity_scale, r.price_mean, r.price_scale, *(x for c in r.centers for x in c)]
        return all(x is not None and math.isfinite(x) for x in numbers) and min(r.quantity_scale, r.price_scale) > 0 and r.centers and all(len(c) == 2 for c in r.centers)

    log = [r for r in spark.read.parquet(f"{sf001}/model_releases.parquet").collect() if fine(r)]
    received = {r.request_id: r.received_at for r in spark.read.parquet(f"{sf001}/scoring_requests.parquet").collect()}
    scores = streaming_jobs.score_with_new_releases(spark, sf001).collect()
    assert sorted(r.request_id for r in scores) == sorted(received)
    for r in scores:
        due = max(((x.released_at, x.release) for x in log if x.released_at <= received[r.request_id]), default=(None, None))[1]
        assert r.release == due if r.error is None else r.release is None and r.customer_cluster is None


def test_a_failed_save_leaves_the_old_store(spark, sf001):
    store = stored_model(spark, sf001)
    folder = fresh_folder(spark, "test-store")
    scaler, centers, registry = store_tables(spark, store)
    save_store(scaler, centers, registry, folder)
    broken = registry.withColumn("data_size", F.raise_error(F.lit("made to fail")).cast("bigint"))
    with pytest.raises(Exception, match="made to fail"):
        save_store(scaler.where("feature = 'price'"), centers, broken, folder)
    assert load_store(*read_store_tables(spark, folder)) == store
    save_store(scaler, centers.where("model = 'model_1'"), registry.where("model = 'model_1'"), folder)
    assert list(load_store(*read_store_tables(spark, folder)).models) == ["model_1"]


def test_a_repeated_batch_counts_once(spark):
    folder = fresh_folder(spark, "test-commits")
    assert commits.current(spark, folder) is None and commits.read_all(spark, folder, "t", "id bigint").count() == 0
    for number, rows in ((0, 3), (1, 4), (1, 4)):
        last = commits.commit({"t": spark.range(rows)}, folder, number)
    assert commits.read_all(spark, folder, "t", "id bigint").count() == 7
    commits.forget(spark, last)
    assert commits.read_all(spark, folder, "t", "id bigint").count() == 7
