"""Publishing messages to a topic.

Two transports share one interface:

* ``KafkaTopic`` writes with Spark's Kafka sink, which retries failed sends
  (``kafka.retries``, ``kafka.retry.backoff.ms``) and fails the job when a
  send still fails; it needs the spark-sql-kafka connector.
* ``FolderTopic`` appends the messages as parquet files with the columns a
  stream source delivers (key, value, topic, partition, offset, timestamp,
  timestampType), so a file stream can subscribe to it. Each publish writes
  new partitions numbered after those already there, so (partition, offset)
  stays unique. Failed tasks are retried by Spark and the job fails after the
  retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.schemas import MESSAGE
from basketlens.sources.messages import TRANSACTIONS_TOPIC, subscribe_kafka

PUBLISH_RETRIES = 5
RETRY_BACKOFF_MS = 1000
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    topic: str = TRANSACTIONS_TOPIC
    retries: int = PUBLISH_RETRIES
    retry_backoff_ms: int = RETRY_BACKOFF_MS

    def publish(self, values: DataFrame) -> None:
        (
            values.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
            .option("kafka.retries", str(self.retries))
            .option("kafka.retry.backoff.ms", str(self.retry_backoff_ms))
            .save()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .load()
        )

    def stream(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        return subscribe_kafka(spark, self.servers, self.topic, max_offsets_per_trigger=max_offsets_per_trigger)


@dataclass(frozen=True)
class FolderTopic:
    folder: str
    topic: str = TRANSACTIONS_TOPIC

    def _next_partition(self, spark: SparkSession) -> int:
        """One past the highest partition already in the folder (0 for a new topic)."""
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
            return 0
        top = spark.read.schema(MESSAGE).parquet(self.folder).agg(F.max("partition")).collect()[0][0]
        return 0 if top is None else top + 1

    def publish(self, values: DataFrame) -> None:
        part = F.spark_partition_id()
        first = self._next_partition(values.sparkSession)
        messages = values.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value"),
            F.lit(self.topic).alias("topic"),
            (part + F.lit(first)).alias("partition"),
            (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _PARTITION_SHIFT)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        messages.write.mode("append").parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self.folder).where(F.col("topic") == self.topic)

    def stream(self, spark: SparkSession, files_per_batch: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.folder)
