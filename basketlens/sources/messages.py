"""Transaction messages: subscribing to a topic and decoding its JSON values.

A message source delivers (key, value, topic, partition, offset, timestamp,
timestampType) rows, whether it is a Kafka topic or a dump of one. Values are
keyless UTF-8 JSON transactions; decoding is permissive: a malformed, empty
or null value gives a row of nulls and a mistyped field gives a null field,
so bad input never stops the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.strict_json import parse_object
from basketlens.schemas import TRANSACTION, TRANSACTION_FIELDS

TRANSACTIONS_TOPIC = "retail-transactions"


def kafka_options(servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> dict:
    """Options of a Kafka subscription from the earliest offset that tolerates lost offsets.

    ``max_offsets_per_trigger`` bounds a micro-batch, so a backlog is landed in
    batches of known size instead of one huge first batch.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def subscribe_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = TRANSACTIONS_TOPIC,
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a (streaming) DataFrame; needs the spark-sql-kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    options = kafka_options(servers, topic, max_offsets_per_trigger if streaming else None)
    return reader.format("kafka").options(**options).load()


def subscribe(messages: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """Messages of exactly one topic (all columns unchanged; nulls and copies kept)."""
    return messages.where(F.col("topic") == F.lit(topic))


def decode(messages: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """Parse each value against the eight-field schema and flatten it."""
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in TRANSACTION.fields)
    parsed = parse_object(F.col("value").cast("string"), fields)
    return messages.select(*keep, parsed.alias("_t")).select(*keep, *[F.col(f"_t.{c}").alias(c) for c in TRANSACTION_FIELDS])


def processed_time(clock: dt.datetime | None = None) -> Column:
    """The micro-batch's time, or a fixed clock reading when one is injected."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def stamp(decoded: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    return decoded.withColumn("processed_time", processed_time(clock))
