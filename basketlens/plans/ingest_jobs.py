"""Ingest jobs: sheet rows and workbooks to messages, messages to landed batches."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators import sheet
from basketlens.schemas import MESSAGE
from basketlens.session import fresh_folder
from basketlens.sources import messages as msg
from basketlens.sources.landing import scan_landing, union_batches as union_landed
from basketlens.sources.topics import FolderTopic, KafkaTopic
from basketlens.sources.workbooks import LISTING, list_workbooks, read_workbooks
from basketlens.streaming.landing import LANDING_TRIGGER, land_available, start_landing
from basketlens.tables import read_table, stream_table

log = logging.getLogger(__name__)

# Fixed clock of the stamping report, so its output is reproducible.
REPORT_CLOCK = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _sheet(spark, folder) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.drop_incomplete(_sheet(spark, folder))


def sheet_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.sheet_profile(_sheet(spark, folder))


def normalize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.normalize_transactions(sheet.drop_incomplete(_sheet(spark, folder)))


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.encode_json(sheet.normalize_transactions(sheet.drop_incomplete(_sheet(spark, folder))))


def publish_sheet(rows: DataFrame, topic: FolderTopic | KafkaTopic) -> None:
    """Publish every complete sheet row as one JSON message."""
    topic.publish(sheet.encode_json(sheet.normalize_transactions(sheet.drop_incomplete(rows), wide_quantity=True)))


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every complete sheet row to a fresh topic and read the topic back."""
    topic = FolderTopic(fresh_folder(spark, "topic"))
    publish_sheet(_sheet(spark, folder), topic)
    return topic.read(spark).select("topic", "value")


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the first sheet of every uploaded workbook, cells keyed by their header."""
    return read_workbooks(read_table(spark, folder, "workbook_files"))


def publish_workbooks(files: DataFrame, topic: FolderTopic | KafkaTopic, header_fields: dict[str, str] | None = None) -> None:
    """Publish the complete rows of every workbook; warns about absent columns, counted in the same pass.

    ``header_fields`` maps the header texts of uploads that differ to the published fields.
    """
    absent = Observation()
    rows = sheet.count_missing_columns(read_workbooks(files), absent, header_fields)
    topic.publish(sheet.encode_json(sheet.workbook_transactions(sheet.complete_workbook_rows(rows), header_fields)))
    for column, lacking in absent.get.items():
        if lacking:
            log.warning("no column %r for %d workbook rows; its default is used", column, lacking)


def publish_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the complete rows of every uploaded workbook; the messages parsed back."""
    files = read_table(spark, folder, "workbook_files")
    topic = FolderTopic(fresh_folder(spark, "topic"))
    publish_workbooks(files, topic)
    return msg.decode(topic.read(spark), keep=())


def publish_mapped_workbooks(spark: SparkSession, folder: str, header_fields: dict[str, str] | None = None) -> DataFrame:
    """Publish the complete rows of uploads with differing headers; the messages parsed back."""
    topic = FolderTopic(fresh_folder(spark, "topic"))
    publish_workbooks(read_table(spark, folder, "workbook_files"), topic, header_fields or sheet.HEADER_FIELDS)
    return msg.decode(topic.read(spark), keep=())


def topic_subscribe(spark: SparkSession, folder: str) -> DataFrame:
    return msg.subscribe(read_table(spark, folder, "retail_messages"))


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode(msg.subscribe(read_table(spark, folder, "retail_messages")))


def stamp_processed_time(spark: SparkSession, folder: str) -> DataFrame:
    decoded = msg.decode(msg.subscribe(read_table(spark, folder, "retail_messages")))
    return msg.stamp(decoded, REPORT_CLOCK).select("partition", "offset", "processed_time")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Landed history plus newly decoded messages, matched by column name, duplicates kept."""
    landed = read_table(spark, folder, "landed_batches")
    decoded = msg.decode(msg.subscribe(read_table(spark, folder, "retail_messages")), keep=())
    return union_landed(landed, decoded)


def publish_uploads(spark: SparkSession, uploads: str, topic: FolderTopic | KafkaTopic, header_fields: dict[str, str] | None = None) -> None:
    """Publish the complete rows of every workbook in the folder ``uploads``."""
    publish_workbooks(list_workbooks(spark, uploads), topic, header_fields)


def publish_new_workbooks(
    files: DataFrame,
    topic: FolderTopic | KafkaTopic,
    checkpoint: str,
    header_fields: dict[str, str] | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Publish the complete rows of every workbook of a stream of files, each once.

    ``trigger=None`` takes in what is available, then stops. A run that breaks
    off while it publishes repeats the files of that micro-batch when it is
    started again with its ``checkpoint``, so none is lost.
    """
    writer = files.writeStream.foreachBatch(lambda batch, _: publish_workbooks(batch, topic, header_fields))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def publish_upload_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish uploaded workbooks as they arrive, with differing headers mapped; the messages parsed back."""
    work = fresh_folder(spark, "uploads")
    topic = FolderTopic(f"{work}/topic")
    files = stream_table(spark, folder, "workbook_files", LISTING)
    publish_new_workbooks(files, topic, f"{work}/checkpoint", sheet.HEADER_FIELDS).awaitTermination()
    return msg.decode(topic.read(spark), keep=())


def land_topic(
    spark: SparkSession, topic: FolderTopic | KafkaTopic, output: str, checkpoint: str, trigger: str | None = LANDING_TRIGGER
) -> StreamingQuery:
    """Land the topic under ``output`` until the query is stopped; ``trigger=None`` lands what is available, then stops."""
    return start_landing(topic.stream(spark), output, checkpoint, topic.topic, trigger)


def _land_stream(spark: SparkSession, stream: DataFrame) -> DataFrame:
    work = fresh_folder(spark, "landing")
    land_available(stream, f"{work}/out", f"{work}/checkpoint")
    return scan_landing(spark, f"{work}/out")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the transaction topic (a message dump read as a stream) in one bounded run."""
    return _land_stream(spark, stream_table(spark, folder, "retail_messages", MESSAGE))


def landing_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded, stamped messages appended by the JSON file sink, read back through its commit log."""
    return _land_stream(spark, stream_table(spark, folder, "retail_messages", MESSAGE))


def workbook_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks published to an empty topic, then landed by the stream."""
    files = read_table(spark, folder, "workbook_files")
    topic = FolderTopic(fresh_folder(spark, "topic"))
    publish_workbooks(files, topic)
    return _land_stream(spark, topic.stream(spark))



# ---------------------------------------------------------------- reference SQL

_COMPLETE_SHEET_ROWS = """
  InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL AND Quantity IS NOT NULL
  AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL
  AND NOT (CAST(Quantity AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(UnitPrice AS VARCHAR) IN ('nan', '-nan'))
  AND NOT (CAST(CustomerID AS VARCHAR) IN ('nan', '-nan'))"""

DROP_INCOMPLETE_SQL = f"SELECT * FROM invoice_lines WHERE {_COMPLETE_SHEET_ROWS}"

SHEET_PROFILE_SQL = f"""SELECT count(*) AS rows, count(*) FILTER (WHERE {_COMPLETE_SHEET_ROWS}) AS complete_rows,
  ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'] AS column_names
FROM invoice_lines"""

NORMALIZE_TRANSACTIONS_SQL = f"""SELECT InvoiceNo, StockCode, Description, CAST(trunc(Quantity) AS INTEGER) AS Quantity,
  strftime(timezone('UTC', InvoiceDate), '%Y-%m-%d %H:%M:%S') AS InvoiceDate, UnitPrice,
  CASE WHEN CustomerID = floor(CustomerID) THEN CAST(CAST(CustomerID AS HUGEINT) AS VARCHAR) ELSE CAST(CustomerID AS VARCHAR) END
    AS CustomerID,
  Country
FROM invoice_lines WHERE {_COMPLETE_SHEET_ROWS}"""

TOPIC_SUBSCRIBE_SQL = "SELECT * FROM retail_messages WHERE topic = 'retail-transactions'"

# Permissive decoding: a non-object value gives all nulls; a mistyped field gives null.
_DECODED_SQL = """
msgs AS (
  SELECT "partition", "offset", CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN decode(value) END AS j
  FROM retail_messages WHERE topic = 'retail-transactions'
), decoded AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.InvoiceNo') <> 'NULL' THEN json_extract_string(j, '$.InvoiceNo') END AS InvoiceNo,
    CASE WHEN json_type(j, '$.StockCode') <> 'NULL' THEN json_extract_string(j, '$.StockCode') END AS StockCode,
    CASE WHEN json_type(j, '$.Description') <> 'NULL' THEN json_extract_string(j, '$.Description') END AS Description,
    CASE WHEN json_type(j, '$.Quantity') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.Quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(j, '$.Quantity') AS INTEGER) END AS Quantity,
    CASE WHEN json_type(j, '$.InvoiceDate') <> 'NULL' THEN json_extract_string(j, '$.InvoiceDate') END AS InvoiceDate,
    CASE WHEN json_type(j, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.UnitPrice') AS DOUBLE) END AS UnitPrice,
    CASE WHEN json_type(j, '$.CustomerID') <> 'NULL' THEN json_extract_string(j, '$.CustomerID') END AS CustomerID,
    CASE WHEN json_type(j, '$.Country') <> 'NULL' THEN json_extract_string(j, '$.Country') END AS Country
  FROM msgs
)"""

DECODE_JSON_SQL = f"WITH {_DECODED_SQL} SELECT * FROM decoded"

STAMP_PROCESSED_TIME_SQL = """SELECT "partition", "offset", TIMESTAMP '2027-01-01 00:00:00' AS processed_time
FROM retail_messages WHERE topic = 'retail-transactions'"""

UNION_BATCHES_SQL = f"""WITH {_DECODED_SQL}
SELECT * FROM landed_batches
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, NULL FROM decoded"""
