"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.frames import written


def _pointed(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, then each node's smaller ones, are tied to the smallest node around."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").distinct()
    small = large.groupBy("a").agg(F.min("b").alias("least"))
    tied = large.join(small, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.union(small.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """From links (a, b): every linked ``node`` but the smallest of its component, with that one as ``component``.

    Alternates large-star and small-star steps until nothing changes, which
    takes a number of steps that grows with the logarithm of the component size.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    current, state = written(ordered, "links"), None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        current, state = written(_pointed(current), "links"), now
