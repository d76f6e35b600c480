"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

An inserted or deleted letter changes one letter count by one, a replaced
letter changes two, so near words lie at most two apart (L1 distance) among
the vectors of letter counts. For each pair of word lengths a k-d tree of the
one length is searched with the words of the other: branches whose box lies
further away than the edit allows are pruned, and the words that remain are
compared letter by letter.

The vocabulary grows with the corpus, so the upper part of each tree deals it
out into cells of bounded size. It is fitted on a bounded sample of words that
only sets where the cells part; every word is indexed, and every word searches
all cells within reach. Each cell grows the rest of its tree in a task and
returns one row per searching word: how many near words it found, and the most
frequent of them.

Defined results: null and empty words are left out; repeated rows of a word add
up; a word without near words has none and is its own root; an empty table
gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.frames import sampled, sent_if_small, written

# Task code travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words that a cell should hold, and the sample that the cells are fitted on.
CELL_WORDS = 10_000
SAMPLE_WORDS = 200_000
#: Words in a leaf of a cell's own tree.
LEAF_WORDS = 32
#: Pairs of words that are compared letter by letter at once.
PAIRS = 200_000
#: Variants that are broadcast while roots are looked up; more are joined by a shuffle.
SENT_VARIANTS = 1_000_000

PLACED = "length int, cell int, word string, n long, home boolean"
NEAR = "word string, n_near long, near_n long, near string"
EVERYTHING = np.uint64(2**64 - 1)


def letter_counts(words: list[str]) -> np.ndarray:
    """The letter counts of each word, up to two, as the ones of a 64-bit number.

    Letters fall into 32 classes by their code point. Bit c stands for one
    letter of class c, bit 32 + c for a second one, so the L1 distance of two
    words is the number of bits that differ.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(rows * 32 + (letters & 31), minlength=len(words) * 32).reshape(-1, 32)
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1, bitorder="little").view(np.uint64).ravel()


@dataclass
class Box:
    """A node: the counts that all and that any of its words have, and two halves or, for a leaf, its number and rows."""

    low: np.uint64 = np.uint64(0)
    high: np.uint64 = EVERYTHING
    halves: tuple[Box, Box] | None = None
    leaf: int = 0
    rows: np.ndarray | None = None

    def distance(self, points: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.low & ~points) + np.bitwise_count(points & ~self.high)

    def reached(self, points: np.ndarray, limit: np.ndarray, rows: np.ndarray) -> Iterator[tuple[Box, np.ndarray]]:
        """The leaves whose box lies within ``limit`` of some points, each with the rows of these points."""
        rows = rows[self.distance(points[rows]) <= limit[rows]]
        if len(rows) and self.halves:
            for half in self.halves:
                yield from half.reached(points, limit, rows)
        elif len(rows):
            yield self, rows


def grow(points: np.ndarray, rows: np.ndarray, size: float, space: Box | None = None) -> Box:
    """Halve the points at the count that parts them most evenly until at most ``size`` are left.

    Within a ``space`` the boxes fill it, so that they also take in points not
    seen here; otherwise they fit the points tightly.
    """
    mine = points[rows]
    box = space or Box(np.bitwise_and.reduce(mine), np.bitwise_or.reduce(mine))
    box.rows = rows
    if len(rows) <= size:
        return box
    ones = np.unpackbits(mine.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    middle = int(np.argmin(np.abs(2 * ones - len(rows))))
    if ones[middle] in (0, len(rows)):
        return box
    bit = np.uint64(1 << middle)
    has = (mine & bit) != 0
    below, above = (Box(space.low, space.high & ~bit), Box(space.low | bit, space.high)) if space else (None, None)
    box.halves = grow(points, rows[~has], size, below), grow(points, rows[has], size, above)
    return box


def _numbered(box: Box, first: int = 0) -> int:
    """Number the leaves from ``first`` and forget their sample rows; returns the next free number."""
    box.rows = None
    if box.halves:
        return _numbered(box.halves[1], _numbered(box.halves[0], first))
    box.leaf = first
    return first + 1


def fit_cells(words: DataFrame) -> dict[int, Box]:
    """For each word length, the upper part of its tree. Lengths outside the sample get none and fill one cell each."""
    share = min(1.0, SAMPLE_WORDS / max(words.count(), 1))
    sample = [r.word for r in words.filter(sampled(F.col("word"), share)).select("word").limit(2 * SAMPLE_WORDS).collect()]
    trees = {}
    for length, group in pd.Series(sample, dtype=object).groupby([len(w) for w in sample]):
        points = letter_counts(group.tolist())
        trees[int(length)] = grow(points, np.arange(len(points)), max(1.0, CELL_WORDS * share), Box())
        _numbered(trees[int(length)])
    return trees


def _placed(trees: dict[int, Box]):
    """Deal words out: each to its own cell, and to all cells that can hold a near word."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, spelt, n = batch["word"].tolist(), batch["word"].to_numpy(object), batch["n"].to_numpy()
            points, lengths = letter_counts(words), np.array([len(w) for w in words], np.int64)
            for own in np.unique(lengths).tolist():
                for length in range(max(own - 1, 1), own + 2):
                    limit = np.full(len(points), 2 - abs(own - length))
                    for box, near in trees.get(length, Box()).reached(points, limit, np.flatnonzero(lengths == own)):
                        home = (box.distance(points[near]) == 0) & (length == own)
                        yield pd.DataFrame({"length": length, "cell": box.leaf, "word": spelt[near], "n": n[near], "home": home})

    return place


def one_edit_apart(words: list[str], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For pairs of rows, whether exactly one inserted, deleted or replaced letter turns one word into the other.

    The letters that agree from the front and those that agree from the back
    must leave out just that one letter.
    """
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max()) + 1

    def agreeing(spelt: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        letters = np.array(spelt, f"U{width}").view(np.uint32).reshape(-1, width)
        same = letters[a] == letters[b]
        return np.where(same.all(axis=1), width, same.argmin(axis=1))

    ends = agreeing(words, left, right) + agreeing([w[::-1] for w in words], left, right)
    short, long = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    return np.where(short == long, ends == short - 1, (ends >= short) & (long == short + 1))


def _search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of every row's word among the words at home in this cell."""
    none = pd.DataFrame([], columns=["word", "n_near", "near_n", "near"], dtype=object)
    words, home = rows["word"].tolist(), np.flatnonzero(rows["home"])
    if not len(home):
        return none
    points, length = letter_counts(words), int(rows["length"].iloc[0])
    limit = np.array([2 - abs(len(w) - length) for w in words])
    found = []
    for box, near in grow(points, home, LEAF_WORDS).reached(points, limit, np.arange(len(words))):
        apart = np.bitwise_count(points[near][:, None] ^ points[box.rows][None, :])
        i, j = np.nonzero(apart <= limit[near][:, None])
        found.append((near[i], box.rows[j]))
    searching, other = (np.concatenate(x) for x in zip(*found))
    pairs = [slice(i, i + PAIRS) for i in range(0, len(searching), PAIRS)]
    edited = np.concatenate([one_edit_apart(words, searching[p], other[p]) for p in pairs])
    searching, other = searching[edited], other[edited]
    if not len(searching):
        return none
    frequency, place = rows["n"].to_numpy(), np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[other], -frequency[other], searching))
    word, first, number = np.unique(searching[order], return_index=True, return_counts=True)
    best = other[order][first]
    spelt = rows["word"].to_numpy(object)
    return pd.DataFrame({"word": spelt[word], "n_near": number, "near_n": frequency[best], "near": spelt[best]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the most frequent of them, ``near``, with its ``near_n``.

    Among equally frequent ones the first in code-point order counts. ``words``
    holds each ``word`` once, with its frequency ``n``.
    """
    placed = words.select("word", "n").mapInPandas(_placed(fit_cells(words)), PLACED)
    found = placed.groupBy("length", "cell").applyInPandas(_search_cell, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("least"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.least")).alias("near_n"), "best.near")


def _with_roots(variants: DataFrame) -> DataFrame:
    """Follow each variant's ``form`` to the last one; every round doubles the distance covered."""
    current = written(variants.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = current.join(sent_if_small(onward, SENT_VARIANTS), "root", "left")
        if moved.filter(F.col("next").isNotNull()).isEmpty():
            return current
        current = written(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(counted: DataFrame, times: int = 5) -> DataFrame:
    """Each word's more usual spelling.

    ``counted`` holds ``word`` and its frequency ``n``. A word's ``form`` is its
    most frequent near word if that is at least ``times`` as frequent; its
    ``root`` is the last form reached by following forms. Every form is more
    frequent than its word, so no chain of forms returns to its start.
    """
    words = written(counted.filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = words.join(near_words(words), "word", "left")
    usual = F.col("near_n") >= times * F.col("n")
    formed = written(
        near.select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")),
        "forms",
    )
    roots = _with_roots(formed.filter(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def frequent_words(occurrences: DataFrame, least: int = 5, letters: int = 6) -> DataFrame:
    """``word`` and ``n`` of the words with at least ``letters`` letters and ``least`` occurrences (rows)."""
    return occurrences.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
