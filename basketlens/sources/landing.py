"""Landed batches: JSON-lines files written by the landing stream.

A landed folder is read with the declared nine-column schema, every line of
every file as one row. A folder written by the streaming file sink is read
through the sink's commit log (``_spark_metadata``), so files of batches that
failed or were never committed stay invisible. A missing or empty folder is an
empty table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.schemas import LANDED

# Landed timestamps keep microseconds and an explicit UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(LANDED).option("timestampFormat", TIMESTAMP_FORMAT).json(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LANDED)
        raise


def scan_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.json`` file under a plain folder of batches, searched recursively."""
    try:
        return (
            spark.read.schema(LANDED)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.json")
            .json(folder)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LANDED)
        raise


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; a missing column is null."""
    out = batches[0]
    for more in batches[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    for field in LANDED.fields:
        if field.name not in out.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in LANDED.fields])
