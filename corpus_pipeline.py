"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; it is written
as Parquet, and the next stage reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.frames import written
from basketlens.llm.jaccard_links import first_of_each_class
from basketlens.llm.line_quality import keep_good_documents
from basketlens.llm.pii_spans import redact
from basketlens.llm.sequence_packing import pack_documents
from basketlens.llm.source_mixture import mix, with_form
from basketlens.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the text statistics and the line frequency rule."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return first_of_each_class(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    cleaned = redact(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Select documents to the mixture's weights; a document comes once for each of its epochs."""
    return mix(with_form(docs)).select(*(f"row.{c}" for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences of the permitted lengths."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
