"""Online scoring: lifetime-value scores appended as requests or transactions arrive.

The model store is loaded once, before the stream starts, and enters the plan
as literals; each micro-batch is one stateless projection appended to a
parquet sink with a checkpoint, so a restart never scores a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators import scoring
from basketlens.sources.messages import TRANSACTIONS_TOPIC, decode, subscribe
from basketlens.sources.model_store import ModelStore


def score_requests(requests: DataFrame, store: ModelStore) -> DataFrame:
    """Lifetime-value scores of raw requests (request_id, body), invalid ones with their error."""
    validated = scoring.validate_requests(requests.select("request_id", "body"))
    return scoring.customer_lifetime_value(validated, store, ["request_id"])


def score_transactions(messages: DataFrame, store: ModelStore, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """Lifetime-value scores of decoded transactions; a missing or non-finite Quantity or UnitPrice is an error."""
    decoded = decode(subscribe(messages, topic), keep=("partition", "offset"))
    price_ok = F.col("UnitPrice").isNotNull() & ~F.isnan("UnitPrice") & (F.abs("UnitPrice") != F.lit(float("inf")))
    error = (
        F.when(F.col("Quantity").isNull(), F.lit("message has no valid Quantity"))
        .when(~price_ok, F.lit("message has no valid UnitPrice"))
    )
    validated = decoded.select(
        "partition",
        "offset",
        F.col("Quantity").cast("double").alias("quantity"),
        F.col("UnitPrice").alias("price"),
        error.alias("error"),
    )
    return scoring.customer_lifetime_value(validated, store, ["partition", "offset"])


def start_append(scored: DataFrame, output: str, checkpoint: str, once: bool = True, trigger: str = "30 seconds") -> StreamingQuery:
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(scored: DataFrame, output: str, checkpoint: str) -> None:
    query = start_append(scored, output, checkpoint, once=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
