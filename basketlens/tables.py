"""Reading the named input tables of a data folder.

Every table is one parquet file ``<folder>/<name>.parquet``. Reading through
the DataFrame API keeps predicate pushdown and column pruning at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table of the folder as a file stream source.

    A file stream source needs a directory or glob, so the single file is
    named through a one-file glob (``name[last letter]``), which matches no
    other table in the folder.
    """
    glob = f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob)
