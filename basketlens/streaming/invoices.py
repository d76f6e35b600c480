"""The current state of every invoice, kept from a keyed topic of changes.

Each message carries an invoice's whole new state and a version. Per invoice the
highest version counts, so late and repeated messages do no harm, and neither
does the order in which they arrive. A deletion stays as a version of its own: a
late message from before it does not bring the invoice back.

Each micro-batch commits the newest version of the invoices it touches, together
with the messages it could not use. Readers merge these small tables. Every few
batches one table of all invoices is committed too, and readers start from it, so
a long-running stream does not make them slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from basketlens.functions.strict_json import parse_object
from basketlens.schemas import MESSAGE_WITH_HEADERS
from basketlens.sources.commits import commit, committed

STATE = "InvoiceDate string, CustomerID string, Country string, Lines array<struct<StockCode: string, Quantity: int, UnitPrice: double>>"
#: ``sent`` orders messages of one version: the lowest (time in microseconds, partition, offset) counts. A deletion has no ``state``.
CHANGES = f"InvoiceNo string, version bigint, sent struct<at: bigint, partition: int, offset: bigint>, state struct<{STATE}>"
QUARANTINED = StructType([*MESSAGE_WITH_HEADERS.fields, StructField("reason", StringType())])
#: Micro-batches between two tables of all invoices.
MERGED_EVERY = 50


def header(name: str) -> Column:
    """The text of a message's last header of this name."""
    return F.try_element_at(F.filter("headers", lambda h: h["key"] == name), F.lit(-1))["value"].cast("string")


def judged(messages: DataFrame) -> DataFrame:
    """Messages with the columns of ``CHANGES`` as struct ``change``, and the ``reason`` why one can't be used (null if it can)."""
    digits = header("version")
    version = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))
    sent = F.struct(F.unix_micros("timestamp").alias("at"), "partition", "offset")
    state = parse_object(F.col("value").cast("string"), STATE)
    parsed = messages.withColumn("change", F.struct(F.col("key").cast("string").alias("InvoiceNo"), version.alias("version"), sent.alias("sent"), state.alias("state")))
    lines, told = F.col("change.state.Lines"), F.col("value").isNotNull()
    reason = (
        F.when(F.col("key").isNull(), "no key")
        .when(F.col("change.version").isNull(), "no valid version")
        .when(told & F.col("change.state").isNull(), "not a JSON object")
        .when(told & ~F.coalesce(F.forall(lines, lambda line: line.isNotNull()), F.lit(False)), "no list of lines")
    )
    return parsed.withColumn("reason", reason)


def newest(changes: DataFrame) -> DataFrame:
    """The change that counts for each invoice."""
    earliest = F.struct(*(-F.col(f"sent.{c}") for c in ("at", "partition", "offset")))
    latest = F.max_by(F.struct("version", "sent", "state"), F.struct("version", earliest))
    return changes.groupBy("InvoiceNo").agg(latest.alias("latest")).select("InvoiceNo", "latest.*")


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every invoice, deleted ones included, as of the last finished micro-batch."""
    merged = committed(spark, f"{folder}/merged")
    last = max(merged, default=-1)
    tables = [f"{data}/changes" for number, data in committed(spark, f"{folder}/batches").items() if number > last]
    if merged:
        tables.append(f"{merged[last]}/changes")
    return newest(spark.read.schema(CHANGES).parquet(*tables)) if tables else spark.createDataFrame([], CHANGES)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every invoice that is not deleted; ``line`` counts from 1."""
    lines = read_state(spark, folder).select("InvoiceNo", "version", "state", F.posexplode("state.Lines").alias("position", "content"))
    return lines.select(
        "InvoiceNo", (F.col("position") + 1).alias("line"), "version", "state.InvoiceDate", "state.CustomerID", "state.Country", "content.*"
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that changed nothing because it could not be used, with its reason."""
    tables = [f"{data}/quarantine" for data in committed(spark, f"{folder}/batches").values()]
    return spark.read.schema(QUARANTINED).parquet(*tables) if tables else spark.createDataFrame([], QUARANTINED)


def _add(batch: DataFrame, number: int, folder: str) -> None:
    """Commit one micro-batch under its number, and the table of all invoices when it is due."""
    spark = batch.sparkSession
    if number not in committed(spark, f"{folder}/batches"):
        messages = judged(batch).persist()
        try:
            usable = messages.where(F.col("reason").isNull()).select("change.*")
            commit({"changes": newest(usable), "quarantine": messages.where(F.col("reason").isNotNull()).drop("change")}, f"{folder}/batches", number)
        finally:
            messages.unpersist()
    if number % MERGED_EVERY == MERGED_EVERY - 1 and number not in committed(spark, f"{folder}/merged"):
        commit({"changes": read_state(spark, folder)}, f"{folder}/merged", number)


def start_mirror(messages: DataFrame, folder: str, checkpoint: str, trigger: str | None = "30 seconds") -> StreamingQuery:
    """Keep the invoices under ``folder`` current; ``trigger=None`` takes in what is available, then stops.

    A restart with the same checkpoint loses no change.
    """
    writer = messages.writeStream.foreachBatch(lambda batch, number: _add(batch, number, folder)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()
