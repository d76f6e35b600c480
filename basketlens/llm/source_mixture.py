"""Mixing sources to target weights through a tree of budgets.

The tree's levels are columns, by default form (article or note), language and
source. The token budget of the corpus is shared out from the root: the
children of a node get it in proportion to their weights, but none gets more
than its documents can give in ``max_epochs`` passes. What a child cannot use
goes to its siblings first. Because a node's own limit is the sum of its
children's, only what a whole family cannot use reaches the families above.

Each leaf then takes the beginning of its token stream: whole passes over its
documents, and of the next pass, in an order seeded by leaf pass, the documents
up to the budget. The last document is taken whole, so a leaf exceeds its
budget by less than one document.

No leaf is ever ordered as a whole. Its documents fall into ``BINS`` ranges of
their order hash; sums per range find the one range where the budget ends, and
only that range is ordered. Documents are compared with their leaf's last
order hash, so texts are not shuffled.

Defined results: null levels form leaves of their own; null and empty texts
have no tokens and come along with the passes; repeated rows are taken or left
together; an empty table gives an empty mixture; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.frames import sent_if_small, whole_text, written
from basketlens.tables import read_table

#: Ranges of the order hash per leaf.
BINS_BITS = 12
#: Texts from this many characters on are articles, shorter ones notes.
ARTICLE_CHARS = 2_000


@dataclass(frozen=True)
class Mixture:
    """``levels``: columns from the root down. ``weights``: (level, value) to target weight.

    A node without a stated weight weighs its tokens to the power
    ``temperature``, so 1 keeps the corpus as it is and 0 treats siblings
    alike. ``budget``: tokens to select, as a share of all tokens.
    ``sent_leaves`` bounds the leaf table that is broadcast.
    """

    levels: Sequence[str] = ("form", "lang", "source")
    weights: Mapping[tuple[str, str], float] = field(default_factory=dict)
    temperature: float = 0.7
    budget: float = 1.0
    max_epochs: int = 4
    seed: int = 17
    sent_leaves: int = 200_000


def share_out(nodes: DataFrame, parents: list[str], budget: Column) -> DataFrame:
    """Share each family's ``budget`` by ``weight``, none above its ``limit``, into column ``given``.

    With siblings sorted by limit per weight, the level to which the others
    fill up is the largest one that any cut between full and open siblings gives.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    filled = family.orderBy(F.col("limit") / F.col("weight"), "name")
    before = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = nodes.withColumn("level", (budget - before) / open_weight)
    return levelled.withColumn("given", F.least(F.col("limit"), F.greatest(F.col("weight") * F.max("level").over(family), F.lit(0.0)))).drop("level")


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Token budget ``given`` of each leaf from its ``tokens``."""
    levels = list(mixture.levels)
    above = None
    for depth, level in enumerate(levels, 1):
        path = levels[:depth]
        stated = [F.when(F.col(level) == value, F.lit(float(w))) for (where, value), w in mixture.weights.items() if where == level]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens"))
        nodes = nodes.select(
            *path,
            F.col(level).alias("name"),
            (F.col("tokens") * mixture.max_epochs).alias("limit"),
            F.coalesce(*stated, F.pow(F.greatest("tokens", F.lit(1.0)), F.lit(mixture.temperature))).alias("weight"),
            "tokens",
        )
        if above is None:
            total = F.sum("tokens").over(Window.partitionBy(F.lit(0))) * mixture.budget
            nodes = nodes.withColumn("budget", total)
        else:
            nodes = nodes.join(above, path[:-1])
        above = share_out(nodes, path[:-1], F.col("budget")).select(*path, F.col("given").alias("budget"))
    return above


def _order(mixture: Mixture, epoch: Column, key: Column) -> Column:
    """Place of a document in a pass, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), epoch, key), 1)


def plan_leaves(docs: DataFrame, mixture: Mixture, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each leaf its whole passes ``epochs`` and ``last``, the largest order hash taken from the pass after them."""
    levels = list(mixture.levels)
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    tokens = F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    slim = written(docs.select(F.col(key).alias("key"), *named, tokens.alias("tokens")), "document-tokens")
    leaves = slim.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    passes = F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(1.0)) + 1e-9)
    plan = leaf_budgets(leaves, mixture).join(leaves, levels).select(*levels, passes.cast("int").alias("epochs"), (F.col("budget") - passes * F.col("tokens")).alias("rest"))
    plan = sent_if_small(written(plan, "leaf-plan"), mixture.sent_leaves)
    order = _order(mixture, F.col("epochs"), F.col("key"))
    placed = slim.join(plan, levels).filter("rest > 0").select(*levels, "rest", "tokens", order.alias("order"))
    ranged = placed.withColumn("range", F.shiftrightunsigned("order", 63 - BINS_BITS))
    sums = ranged.groupBy(*levels, "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("range")) - F.col("tokens")
    cut = sums.withColumn("before", upto).filter("before < rest").groupBy(*levels).agg(F.max("range").alias("range"), F.max("before").alias("before"))
    cut = sent_if_small(written(cut, "leaf-cut"), mixture.sent_leaves)
    so_far = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    last = (
        ranged.join(cut, [*levels, "range"])
        .withColumn("start", F.col("before") + F.coalesce(so_far, F.lit(0)))
        .filter("start < rest")
        .groupBy(*levels)
        .agg(F.max("order").alias("last"))
    )
    return written(plan.join(last, levels, "left").select(*levels, "epochs", F.coalesce("last", F.lit(-1)).alias("last")), "mixture")


def mix(docs: DataFrame, mixture: Mixture = Mixture(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The selected documents: the input ``row``, its ``epoch`` and its ``place`` in that epoch; a document recurs in each of its epochs."""
    plan = plan_leaves(docs, mixture, key, text)
    levels = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in mixture.levels]
    leaves = sent_if_small(plan, mixture.sent_leaves)
    placed = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), *levels).join(leaves, list(mixture.levels))
    takes = F.col("epochs") + (_order(mixture, F.col("epochs"), F.col("key")) <= F.col("last")).cast("int")
    taken = placed.withColumn("takes", takes).filter("takes > 0")
    return taken.select("row", "key", F.explode(F.sequence(F.lit(0), F.col("takes") - 1)).alias("epoch")).select(
        "row", "epoch", _order(mixture, F.col("epoch"), F.col("key")).alias("place")
    )


def with_form(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``form``, the top level of the default tree."""
    return docs.withColumn("form", F.when(F.length(whole_text(text)) >= ARTICLE_CHARS, "article").otherwise("note"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the default mixture, by epoch and place."""
    docs = with_form(read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
    return mix(docs).select("row.doc_id", "row.form", "row.lang", "row.source", "epoch", "place")
