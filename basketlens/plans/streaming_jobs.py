"""Online scoring jobs: requests or transactions read as streams, scored on arrival.

Each job runs the stream once over everything available (a bounded run of
the same query a continuous deployment would run on a trigger), appends the
scored rows to a parquet sink with a checkpoint, and returns the sink read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans.ingest_jobs import _DECODED_SQL
from basketlens.plans.scoring_reports import stored_model
from basketlens.schemas import MESSAGE, MESSAGE_WITH_HEADERS, SCORING_REQUEST
from basketlens.session import fresh_folder
from basketlens.streaming import invoices, releases, sales
from basketlens.streaming import scoring as online
from basketlens.tables import read_table, stream_table


def _run(spark: SparkSession, scored: DataFrame) -> DataFrame:
    work = fresh_folder(spark, "scores")
    online.run_available(scored, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(scored.schema).parquet(f"{work}/out")


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    store = stored_model(spark, folder)  # loaded once, before the stream starts
    requests = stream_table(spark, folder, "scoring_requests", SCORING_REQUEST)
    return _run(spark, online.score_requests(requests, store))


def stream_score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    store = stored_model(spark, folder)
    messages = stream_table(spark, folder, "retail_messages", MESSAGE)
    return _run(spark, online.score_transactions(messages, store))


def live_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and returns per hour and country, as the stream's totals stand once the whole topic is taken in."""
    work = fresh_folder(spark, "live-sales")
    messages = stream_table(spark, folder, "retail_messages", MESSAGE)
    sales.start_totals(messages, f"{work}/totals", f"{work}/checkpoint", trigger=None).awaitTermination()
    return sales.read_totals(spark, f"{work}/totals")


def score_with_new_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Each request scored with the model release that was current when it arrived."""
    work = fresh_folder(spark, "released-scores")
    requests = stream_table(spark, folder, "scoring_requests", SCORING_REQUEST)

    def log() -> DataFrame:
        return read_table(spark, folder, "model_releases")

    releases.start_scoring(requests, log, f"{work}/scores", f"{work}/checkpoint", trigger=None).awaitTermination()
    return releases.read_scores(spark, f"{work}/scores")


def mirror_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every invoice as they stand once the whole topic of changes is taken in."""
    work = fresh_folder(spark, "invoices")
    changes = stream_table(spark, folder, "invoice_changes", MESSAGE_WITH_HEADERS)
    invoices.start_mirror(changes, f"{work}/mirror", f"{work}/checkpoint", trigger=None).awaitTermination()
    return invoices.read_lines(spark, f"{work}/mirror")


# ---------------------------------------------------------------- reference SQL

LIVE_SALES_SQL = f"""WITH {_DECODED_SQL}, timed AS (
  SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN TRY_CAST(InvoiceDate AS TIMESTAMP) END AS invoice_time
  FROM decoded
)
SELECT date_trunc('hour', invoice_time) AS hour, Country, count(*) AS lines,
  coalesce(sum(Quantity * UnitPrice) FILTER (WHERE Quantity > 0), 0e0) AS sales_value,
  coalesce(sum(Quantity * UnitPrice) FILTER (WHERE Quantity < 0), 0e0) AS returns_value
FROM timed
WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND isfinite(UnitPrice) AND invoice_time IS NOT NULL
GROUP BY ALL"""
