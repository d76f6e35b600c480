"""Landing the transaction topic as JSON-lines batches.

Each micro-batch is decoded, stamped with the batch's processing time and
appended to the landed folder by the file sink. The checkpoint records the
source offsets and the sink's commit log records which files belong to a
committed batch, so a restart with the same checkpoint resumes after the last
committed batch: no message is lost or landed twice, and files of a batch
that failed before its commit are never read. The stream is stateless: there
is no watermark, window or deduplication, and late or redelivered messages
are landed as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketlens.sources.landing import TIMESTAMP_FORMAT
from basketlens.sources.messages import TRANSACTIONS_TOPIC, decode, stamp, subscribe

LANDING_TRIGGER = "30 seconds"


def landed_rows(messages: DataFrame, topic: str = TRANSACTIONS_TOPIC, clock=None) -> DataFrame:
    """Decoded, stamped transactions of one topic (the nine landed columns)."""
    return stamp(decode(subscribe(messages, topic), keep=()), clock)


def start_landing(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    topic: str = TRANSACTIONS_TOPIC,
    trigger: str | None = LANDING_TRIGGER,
    query_name: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the landing stream; ``trigger=None`` runs once over what is available, then stops.

    ``files_per_batch`` merges each micro-batch's partitions (no shuffle) so a
    long-running stream does not leave one small file per topic partition
    every trigger.
    """
    rows = landed_rows(messages, topic)
    if files_per_batch:
        rows = rows.coalesce(files_per_batch)
    writer = (
        rows.writeStream.format("json")
        .outputMode("append")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def land_available(
    messages: DataFrame, output: str, checkpoint: str, topic: str = TRANSACTIONS_TOPIC, files_per_batch: int | None = None
) -> None:
    """One bounded run: land everything available now, then stop."""
    query = start_landing(messages, output, checkpoint, topic, trigger=None, files_per_batch=files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
