"""Running sales and returns per hour and country, from the live transaction topic.

The stream keeps one total per hour of the invoice and country, however late a
message arrives, so the state grows with trading hours and countries and not
with messages. After each micro-batch all totals are committed as one table:
readers always find a complete one, at most a trigger behind.

Amounts are added up as decimals. Their sum doesn't depend on the order of the
messages, nor on how they fall into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.totals import exact_total
from basketlens.sources.commits import commit, current, forget
from basketlens.sources.messages import TRANSACTIONS_TOPIC, decode, subscribe
from basketlens.streaming.history import finite, utc_time

TOTALS = "hour timestamp, Country string, lines bigint, sales_value double, returns_value double"
#: Earlier tables of totals that stay for readers still busy with them.
KEPT_TABLES = 10


def hourly_sales(messages: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """Totals of a topic's transactions, for a table or a stream.

    Left out are messages without a quantity, a finite unit price or an existing
    invoice date. Redelivered copies count each time.
    """
    lines = decode(subscribe(messages, topic), keep=()).withColumn("invoice_time", utc_time(F.col("InvoiceDate")))
    counted = lines.where(F.col("Quantity").isNotNull() & finite(F.col("UnitPrice")) & F.col("invoice_time").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("invoice_time") / 3600) * 3600)
    amount = F.col("Quantity") * F.col("UnitPrice")
    return counted.groupBy(hour.alias("hour"), "Country").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_total(amount, F.col("Quantity") > 0).alias("sales_value"),
        exact_total(amount, F.col("Quantity") < 0).alias("returns_value"),
    )


def start_totals(messages: DataFrame, folder: str, checkpoint: str, trigger: str | None = "30 seconds") -> StreamingQuery:
    """Keep the totals under ``folder`` current; ``trigger=None`` takes in what is available, then stops.

    A restart with the same checkpoint goes on from the stored totals and counts no message twice.
    """
    made: list[str] = []

    def store(totals: DataFrame, batch: int) -> None:
        made.append(commit({"totals": totals}, folder))
        while len(made) > KEPT_TABLES:
            forget(totals.sparkSession, made.pop(0))

    writer = hourly_sales(messages).writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals as of the last finished micro-batch."""
    data = current(spark, folder)
    return spark.read.schema(TOTALS).parquet(f"{data}/totals") if data else spark.createDataFrame([], TOTALS)
