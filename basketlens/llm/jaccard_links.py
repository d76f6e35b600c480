"""Near-duplicate classes: an exact Jaccard join on five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at
least 75 %. Classes are the connected components of the links.

1. Documents with equal sets are collapsed to one representative.
2. Representatives that could link are brought together: each set has 24 keys
   of three min-hashes, and sets that share a key, directly or through others,
   form a family. A link at exactly 75 % shares no key with a chance of two in
   a million; closer texts practically always share one.
3. Families are joined block by block with adaptive multi-match prefixes.
   Shingles are ordered from rare to common. A set's prefix is lengthened as
   long as that lowers the estimated number of candidates, and a pair is
   verified only if it shares as many prefix shingles as the longer prefixes
   demand. Pairs already known to be connected are skipped.

Every block pair has a bounded number of sets, so no family meets in one task.
Each returns at most a spanning forest of links, never all pairs.

Defined results: null texts and texts without words have an empty set and stay
alone; a text of fewer than five words has one shingle, its whole sequence;
repeated rows fall into one class; an empty table gives an empty result.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import components
from basketlens.llm.frames import sent_if_small, written
from basketlens.tables import read_table

# Task code travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 5
PERCENT = 75
KEYS, HASHES_PER_KEY = 24, 3
#: Sets per block, and the characters of text that a block should not exceed.
BLOCK_SETS = 1_000
BLOCK_CHARS = 4_000_000
#: Ids of later copies that are broadcast; more are joined by a shuffle.
SENT_IDS = 1_000_000
#: Words whose hash a task remembers.
REMEMBERED = 400_000

SKETCH = "doc_id long, n_shingles long, n_chars long, set_key long, keys array<long>"
LINK = "a long, b long"


class WordHashes(dict):
    """64-bit hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes. A to Z count as a to z; words end at white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(GRAM, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = _mixed(total + each[k : k + len(total)])
    return np.unique(total + np.uint64(size))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    factors = _mixed(np.arange(1, KEYS * HASHES_PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(text, hashes)
            if len(found):
                least = np.array([((found * f) >> np.uint64(7)).min() for f in factors]).reshape(KEYS, HASHES_PER_KEY)
                keys = _mixed(_mixed(least[:, 0] + np.arange(KEYS, dtype=np.uint64)) + _mixed(least[:, 1]) * np.uint64(3) + least[:, 2])
                digest = xxhash.xxh64_intdigest(found.tobytes())
                rows.append((doc_id, len(found), len(text), np.uint64(digest).astype(np.int64), keys.astype(np.int64)))
            else:
                rows.append((doc_id, 0, 0, None, None))
        out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "n_chars", "set_key", "keys"])
        yield out.astype({"set_key": "Int64"})


def join_sets(sets: list[np.ndarray], left: range, right: range, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between the ``left`` and the ``right`` sets (one range: among them) that span their components.

    Adaptive multi-match prefixes: with prefixes of n - ceil(t n) + l shingles,
    linked sets share at least l of them. Each set takes the l with the lowest
    estimated cost, and a pair must share the smaller l of the two.
    """
    rarity = Counter(np.concatenate(sets).tolist()) if sets else Counter()
    ordered = [sorted(s.tolist(), key=lambda x: (rarity[x], x)) for s in sets]
    needed = [-(-percent * len(s) // 100) for s in sets]
    depth = []
    for s, least in zip(ordered, needed):
        costs = np.cumsum([rarity[x] - 1 for x in s])
        options = [m for m in (1, 2, 4, 8, 16, 32) if m <= least] or [1]
        depth.append(min(options, key=lambda m: costs[min(len(s), len(s) - least + m) - 1] * (1 + 1 / m) + 40 * len(sets) / m**2))
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lookup: defaultdict[int, list[int]] = defaultdict(list)
    for i in left:
        for x in ordered[i][: len(sets[i]) - needed[i] + depth[i]]:
            lookup[x].append(i)
    links = []
    plainest_first = sorted(right, key=lambda i: sum(rarity[x] == 1 for x in ordered[i]))
    for j in plainest_first:
        shared: Counter[int] = Counter()
        for x in ordered[j][: len(sets[j]) - needed[j] + depth[j]]:
            shared.update(lookup.get(x, ()))
        for i, matches in shared.most_common():
            short, long = sorted((len(sets[i]), len(sets[j])))
            if i == j or matches < min(depth[i], depth[j]) or 100 * short < percent * long or root(i) == root(j):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (short + long - common):
                parent[root(i)] = root(j)
                links.append((i, j))
    return links


def _join_block_pair(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    hashes = WordHashes()
    rows = rows.sort_values(["block", "doc_id"])
    sets = [shingle_set(t, hashes) for t in rows["text"]]
    ids, first = rows["doc_id"].tolist(), int((rows["block"] == rows["block"].iloc[0]).sum())
    one = first == len(ids)
    links = join_sets(sets, range(first), range(first) if one else range(first, len(ids)))
    return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id of the class."""
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = written(texts.mapInPandas(_sketch, SKETCH), "sketches")
    filled = sketches.filter("n_shingles > 0")
    equal = written(filled.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.max("n_chars").alias("n_chars"), F.min_by("keys", "doc_id").alias("keys")), "equal-sets")
    keyed = equal.select("first", F.posexplode("keys").alias("place", "key"))
    meeting = keyed.groupBy("place", "key").agg(F.min("first").alias("least"), F.count("*").alias("sets")).filter("sets > 1")
    near = keyed.join(meeting, ["place", "key"]).filter("first > least").select(F.col("first").alias("a"), F.col("least").alias("b"))
    families = components(near)
    members = families.union(families.select(F.col("component").alias("node"), "component").distinct())
    links = components(_family_links(texts, members.join(equal.select(F.col("first").alias("node"), "n_chars"), "node")))
    classes = equal.join(links, equal["first"] == links["node"], "left").select("set_key", F.coalesce("component", "first").alias("component_id"))
    return sketches.join(classes, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _family_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Join the sets of each family (``node``, ``component``, ``n_chars``), block against block."""
    sizes = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n_chars").alias("chars"))
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("chars") / BLOCK_CHARS)).cast("int")
    placed = members.join(sizes.select("component", blocks.alias("blocks")), "component")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    paired = placed.select(F.col("node").alias("doc_id"), "component", "block", F.explode(others).alias("other"))
    named = paired.select("doc_id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return named.join(texts, "doc_id").groupBy("component", "low", "high").applyInPandas(_join_block_pair, LINK)


def first_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their near duplicates: of each class the one with the smallest id stays.

    Of several rows with one id, one stays.
    """
    classes = near_duplicates(docs, key, text).groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
    found = written(classes.filter("doc_id <> component_id or rows > 1"), "later-copies")
    copies = found.select(F.col("doc_id").alias(key))
    unique = docs.join(sent_if_small(copies, SENT_IDS), key, "left_anti").select(*docs.columns)
    repeated = found.filter("doc_id = component_id").select(F.col("doc_id").alias(key))
    if repeated.isEmpty():
        return unique
    return unique.unionByName(docs.join(sent_if_small(repeated, SENT_IDS), key, "left_semi").select(*docs.columns).dropDuplicates([key]))


def jaccard_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
