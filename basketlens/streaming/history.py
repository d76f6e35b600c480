"""The curated history: landed batches as one clean table by invoice day.

One stateless stream reads the landed batches once and feeds two tables: the
good lines, in order of their invoice day, and the bad ones with their reason.
Both are committed together under the micro-batch's number, so a run that
breaks off between them loses nothing, and a repeated batch counts once. A
later run takes in only the new batches. Copies are merged when the table is
read, so no run rewrites what an earlier one wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketlens.schemas import LANDED
from basketlens.sources.commits import commit, committed, read_all

FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "invoice_time", "UnitPrice", "CustomerID", "Country"]
LINES = "InvoiceNo string, StockCode string, Description string, Quantity int, invoice_time timestamp, UnitPrice double, CustomerID string, Country string, processed_time timestamp, invoice_day date"
QUARANTINED = StructType([*LANDED.fields, StructField("reason", StringType())])
#: Lines of a file. Small days share one, large days take several.
LINES_PER_FILE = 1_000_000


def utc_time(text: Column) -> Column:
    """An existing date and time written ``yyyy-MM-dd HH:mm:ss``, read as UTC; anything else is null."""
    form = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return F.when(text.rlike(form), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def finite(value: Column) -> Column:
    return F.coalesce(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit(False))


def with_reason(landed: DataFrame) -> DataFrame:
    """Landed lines with ``invoice_time`` and the ``reason`` why a line is bad (null for a good one)."""
    timed = landed.withColumn("invoice_time", utc_time(F.col("InvoiceDate")))
    reason = (
        F.when(F.coalesce("InvoiceNo", F.lit("")) == "", "no invoice number")
        .when(F.coalesce("StockCode", F.lit("")) == "", "no stock code")
        .when(F.col("Quantity").isNull(), "no quantity")
        .when(~finite(F.col("UnitPrice")), "no finite unit price")
        .when(F.col("invoice_time").isNull(), "no valid invoice date")
    )
    return timed.withColumn("reason", reason)


def _add(batch: DataFrame, number: int, folder: str) -> None:
    """Commit the good and the bad lines of one micro-batch."""
    if number in committed(batch.sparkSession, folder):
        return
    judged = with_reason(batch).persist()
    try:
        good = judged.where(F.col("reason").isNull()).select(
            *[F.regexp_replace(c, r"\.0\z", "").alias(c) if c == "CustomerID" else F.col(c) for c in FIELDS],
            "processed_time",
            F.to_date(F.date_format("invoice_time", "yyyy-MM-dd")).alias("invoice_day"),
        )
        files = 1 + judged.count() // LINES_PER_FILE
        by_day = good.repartitionByRange(files, "invoice_day", F.xxhash64(*FIELDS, "processed_time")).sortWithinPartitions("invoice_day")
        commit({"lines": by_day, "quarantine": judged.where(F.col("reason").isNotNull()).drop("invoice_time")}, folder, number)
    finally:
        judged.unpersist()


def take_in(landed: DataFrame, folder: str) -> None:
    """Add every batch of the landed stream that ``folder`` does not hold yet."""
    writer = landed.writeStream.foreachBatch(lambda batch, number: _add(batch, number, folder))
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table: one row per distinct transaction line, with its number of copies and first landing."""
    return (
        read_all(spark, folder, "lines", LINES)
        .groupBy("invoice_day", *FIELDS)
        .agg(F.min("processed_time").alias("first_processed"), F.count(F.lit(1)).alias("copies"))
        .select(*FIELDS, "first_processed", "copies")
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that was kept out of the clean table, as it landed, with its reason."""
    return read_all(spark, folder, "quarantine", QUARANTINED)
