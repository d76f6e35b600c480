"""Streaming jobs equal their batch counterparts; the landed folder survives restarts."""

from pyspark.sql import functions as F

from basketlens.plans import ingest_jobs, scoring_reports, streaming_jobs
from basketlens.schemas import MESSAGE, TRANSACTION_FIELDS
from basketlens.session import fresh_folder
from basketlens.sources.landing import scan_landing
from basketlens.streaming.landing import land_available


def test_stream_ingest_equals_decode(spark, sf001):
    landed = ingest_jobs.stream_ingest(spark, sf001)
    decoded = ingest_jobs.decode_json(spark, sf001).select(*TRANSACTION_FIELDS)
    assert landed.where(F.col("processed_time").isNull()).count() == 0
    fields = landed.select(*TRANSACTION_FIELDS)
    assert fields.count() == decoded.count()
    assert fields.exceptAll(decoded).count() == 0 and decoded.exceptAll(fields).count() == 0


def test_restart_lands_nothing_twice(spark, sf001):
    work = fresh_folder(spark, "test-restart")
    source, out, ck = f"{work}/source", f"{work}/out", f"{work}/ck"
    messages = spark.read.parquet(f"{sf001}/retail_messages.parquet")
    messages.where("partition < 6").write.parquet(source)

    def stream():
        return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(source)

    land_available(stream(), out, ck)
    first = scan_landing(spark, out).count()
    # A file a failed batch left behind, never committed to the sink's log (made up for the test).
    spark.createDataFrame([("stray",)], "InvoiceNo string").write.json(f"{out}/leftover")
    messages.where("partition >= 6").write.mode("append").parquet(source)
    land_available(stream(), out, ck)
    land_available(stream(), out, ck)  # no new input
    total = scan_landing(spark, out)
    expected = ingest_jobs.decode_json(spark, sf001).select(*TRANSACTION_FIELDS)
    assert first < total.count() == expected.count()
    assert total.select(*TRANSACTION_FIELDS).exceptAll(expected).count() == 0
    assert total.where("InvoiceNo = 'stray'").count() == 0


def test_missing_landing_folder_is_empty(spark):
    assert scan_landing(spark, fresh_folder(spark, "never-written")).count() == 0


def test_stream_score_equals_batch(spark, sf001):
    streamed = streaming_jobs.stream_score(spark, sf001)
    batch = scoring_reports.customer_lifetime_value(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_stream_score_transactions(spark, sf001):
    scored = streaming_jobs.stream_score_transactions(spark, sf001)
    decoded = ingest_jobs.decode_json(spark, sf001)
    assert scored.count() == decoded.count()
    bad = decoded.where(F.col("Quantity").isNull() | F.col("UnitPrice").isNull()).count()
    assert scored.where(F.col("error").isNotNull()).count() == bad
    assert scored.where(F.col("error").isNull() & F.col("customer_cluster").isNull()).count() == 0


def test_plain_batches_are_read_line_by_line(spark):
    import datetime as dt

    from basketlens.sources.landing import TIMESTAMP_FORMAT, scan_batches, union_batches

    # Made-up landed lines: two files of five lines in nested folders.
    folder = fresh_folder(spark, "test-batches")
    when = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(f"{i}", "A", "mug", i, "2026-03-01 11:00:00", 1.5, "42", "France", when) for i in range(10)]
    df = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, "
                                     "InvoiceDate string, UnitPrice double, CustomerID string, Country string, processed_time timestamp")
    df.where("Quantity < 5").coalesce(1).write.option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder}/2026/03/a")
    df.where("Quantity >= 5").coalesce(1).write.option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder}/2026/03/b")
    got = scan_batches(spark, folder)
    assert got.count() == 10
    assert got.exceptAll(df).count() == 0
    assert scan_batches(spark, fresh_folder(spark, "none")).count() == 0
    both = union_batches(got, got.drop("processed_time"))
    assert both.count() == 20 and both.where(F.col("processed_time").isNull()).count() == 10


def test_scoring_restart_scores_nothing_twice(spark, sf001):
    from basketlens.schemas import SCORING_REQUEST
    from basketlens.streaming import scoring as online
    from basketlens.tables import stream_table

    store = scoring_reports.stored_model(spark, sf001)
    work = fresh_folder(spark, "test-score-restart")
    for _ in range(2):
        requests = stream_table(spark, sf001, "scoring_requests", SCORING_REQUEST)
        online.run_available(online.score_requests(requests, store), f"{work}/out", f"{work}/ck")
    scored = spark.read.parquet(f"{work}/out")
    assert scored.count() == scored.select("request_id").distinct().count() == spark.read.parquet(
        f"{sf001}/scoring_requests.parquet").count()
