"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import fresh_folder

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame into the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but compressed and column by column;
    a lost executor re-reads the files instead of repeating the work.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sent_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a written lookup table for broadcast if it has at most ``max_rows`` rows.

    A larger table is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def sampled(value: Column, share: float) -> Column:
    """Whether the value falls into a random ``share`` of all values, however small; equal values always agree."""
    return F.xxhash64(value).bitwiseAND(F.lit(2**63 - 1)) <= F.lit(int(min(1.0, share) * 2**63) - 1)


def whole_text(name: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def words_of(text: Column) -> Column:
    """Words in order: the runs of characters other than white space."""
    return F.filter(F.split(text, SPACE_RUN), lambda w: w != "")


def shingles_of(word_hashes: Column, length: int) -> Column:
    """A hash for each window of ``length`` words, by the position of its first word."""
    starts = F.slice(word_hashes, 1, F.greatest(F.size(word_hashes) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(word_hashes, i + k) for k in range(1, length))))
