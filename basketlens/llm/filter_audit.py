"""What each filter of a chain removes, in every order the chain could run in.

Each document gets a mask of the filters it fails. A set of filters (a
coalition) removes the documents that fail any of them, so the removals of all
coalitions, one small table for each part of the corpus, say everything about
every order:

* a step removes what the coalition up to it removes beyond the one before it;
* a filter's share of the work over all orders (its Shapley value) is the exact
  solution of a weighted least squares problem: shares that add up to the
  removals of all filters and fit the removals of the smaller coalitions best,
  under the Shapley kernel's weights. The normal equations are solved in
  rationals, once, since the solution is linear in the removals.

Documents are only counted; no step compares two of them. Copies of a text are
told from its first occurrence by one grouped minimum over text digests.

Defined results: a null text is an empty text; a null part is the empty string;
repeated rows of one id count as copies of the first; documents without a label
lose neither; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.frames import SPACE_RUN, SPACES, whole_text, written
from basketlens.tables import read_table

FILTERS = "ABCDE"
COPY = "E"
STEP = "array<struct<filter_order string, step int, place int, own int, others int, before int, after int>>"


def _solve(matrix: list[list[Fraction]], sides: list[list[Fraction]]) -> list[list[Fraction]]:
    """Exact solutions of ``matrix`` x = side for several right-hand sides, given and returned row by row."""
    rows = [[*left, *right] for left, right in zip(matrix, sides)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r, row in enumerate(rows):
            if r != i and row[i]:
                rows[r] = [x - row[i] * y for x, y in zip(row, rows[i])]
    return [row[len(matrix) :] for row in rows]


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of ``n`` players, the weight of every coalition's value in the player's share.

    Coalitions are bit masks. The last row and column of the equations hold the
    condition that all shares add up to the value of the whole.
    """
    whole = (1 << n) - 1
    matrix = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    sides = [[Fraction(0)] * (whole + 1) for _ in range(n + 1)]
    for coalition in range(1, whole):
        members = [i for i in range(n) if coalition >> i & 1]
        kernel = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            sides[i][coalition] += kernel
            for j in members:
                matrix[i][j] += kernel
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    sides[n][whole] = Fraction(1)
    return _solve(matrix, sides)[:n]


def _steps(filters: str) -> Column:
    """Every step of every order: its filter's place, and the coalitions of it alone, all others, and those before and after it."""
    steps, whole = [], (1 << len(filters)) - 1
    for order in permutations(range(len(filters))):
        before = 0
        for step, place in enumerate(order, start=1):
            own = 1 << place
            after = before | own
            named = "".join(filters[i] for i in order)
            steps.append({"filter_order": named, "step": step, "place": place, "own": own, "others": whole - own, "before": before, "after": after})
            before = after
    return F.from_json(F.lit(json.dumps(steps)), STEP)


def audit(counted: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order and step, from counted documents.

    ``counted`` holds ``part``, ``mask`` (bit i: the i-th filter fails) and the
    sums ``documents``, ``good`` and ``toxic``, in any number of rows per mask.
    """
    n = len(filters)
    whole = (1 << n) - 1
    sums = ("documents", "good", "toxic")
    masks = counted.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in sums))
    tried = masks.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(whole))))
    removed = F.col("mask").bitwiseAND(F.col("coalition")) != 0
    removals = tried.groupBy("part", "coalition").agg(
        *(F.sum(F.when(removed, F.col(c)).otherwise(0)).alias(c) for c in sums), F.sum("documents").alias("all")
    )
    tables = removals.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("coalition", *sums))).alias("removals"), F.first("all").alias("all"))

    def lost(coalition: Column, what: str = "documents") -> Column:
        return F.get(F.col("removals"), coalition)[what]

    shares = []
    for weights in shapley_weights(n):
        terms = [lost(F.lit(s)) * F.lit(int(w * factorial(n))) for s, w in enumerate(weights) if w]
        shares.append(sum(terms[1:], terms[0]))
    steps = tables.withColumn("shares", F.array(*shares)).select("*", F.inline(_steps(filters)))
    here = lost(F.col("after")) - lost(F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - lost(F.col("after"))).alias("kept"),
        here.alias("removed"),
        (lost(F.col("own")) - here).alias("redundant"),
        (lost(F.lit(whole)) - lost(F.col("others"))).alias("unique_fails"),
        (lost(F.col("after"), "good") - lost(F.col("before"), "good")).alias("good_lost"),
        (lost(F.col("after"), "toxic") - lost(F.col("before"), "toxic")).alias("toxic_lost"),
        F.get(F.col("shares"), F.col("place")).alias("shapley"),
    )


def _text_mask(text: Column) -> Column:
    """Bits of the filters that judge a text by itself: too short, too repetitive, too many capitals, symbols."""
    words = F.split(F.btrim(text, F.lit(SPACES)), SPACE_RUN)  # an empty text gives one empty word, which changes no verdict
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    bits = [F.when(fail, F.lit(1 << i)).otherwise(F.lit(0)) for i, fail in enumerate(fails)]
    return sum(bits[1:], bits[0])


def failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Counted documents by part and failed filters, for ``audit``.

    Every document is first counted as a copy. The first occurrence of each
    text is then moved to the count without that failure.
    """
    read = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), whole_text(text).alias("body"))
    judged = read.select("id", "part", _text_mask(F.col("body")).alias("mask"), F.sha2("body", 256).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    marked = written(judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "judged")
    copy = 1 << FILTERS.index(COPY)
    firsts = marked.groupBy("digest").agg(F.min(F.struct("id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")
    as_copy = (F.col("mask") + copy).alias("mask")
    moved = firsts.select(
        "part",
        F.inline(
            F.array(
                F.struct(as_copy, F.lit(-1).alias("documents"), (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic")),
                F.struct("mask", F.lit(1).alias("documents"), "good", "toxic"),
            )
        ),
    )
    return marked.select("part", as_copy, F.lit(1).alias("documents"), "good", "toxic").unionByName(moved)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents, by language, order and step."""
    return audit(failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
