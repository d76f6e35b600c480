"""Tables that become visible together, in one step.

A commit writes its tables into a new folder and then creates one empty marker
file, which every file store does atomically. Readers only follow markers, so
they get all tables of a commit or none: a writer that fails leaves data that
nobody reads, and the commits before it stay as they were.

    <folder>/data/<number>-<id>/<table>    the tables
    <folder>/commits/<number>-<id>         the marker

A store that is replaced as a whole takes the next free number, and the highest
one is current. A stream numbers its commits by micro-batch, so a batch that is
repeated after a crash counts once.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def committed(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folder of each committed number, in rising order. Of a repeated number the first name counts."""
    markers, files = _path(spark, f"{folder}/commits")
    if not files.exists(markers):
        return {}
    names = sorted((status.getPath().getName() for status in files.listStatus(markers)), reverse=True)
    return dict(sorted((int(name.split("-")[0]), f"{folder}/data/{name}") for name in names))


def current(spark: SparkSession, folder: str) -> str | None:
    """The folder of the commit with the highest number, if there is one."""
    return next(reversed(committed(spark, folder).values()), None)


def commit(tables: dict[str, DataFrame], folder: str, number: int | None = None) -> str:
    """Write ``tables`` side by side, then make them visible; returns their folder.

    Without a ``number`` the commit follows the current one.
    """
    spark = next(iter(tables.values())).sparkSession
    if number is None:
        number = max(committed(spark, folder), default=-1) + 1
    name = f"{number:012d}-{uuid.uuid4().hex}"
    data = f"{folder}/data/{name}"

    def write(table: str) -> None:
        tables[table].write.parquet(f"{data}/{table}")

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables))
    marker, files = _path(spark, f"{folder}/commits/{name}")
    files.create(marker, False).close()
    return data


def forget(spark: SparkSession, data: str) -> None:
    """Delete a commit that this run has made: first its marker, then its tables."""
    folder, name = data.rsplit("/data/", 1)
    for path in (f"{folder}/commits/{name}", data):
        target, files = _path(spark, path)
        files.delete(target, True)


def read_all(spark: SparkSession, folder: str, table: str, schema: StructType | str) -> DataFrame:
    """One table over all commits; empty if there are none."""
    paths = [f"{data}/{table}" for data in committed(spark, folder).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
