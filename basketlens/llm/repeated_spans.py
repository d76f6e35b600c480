"""Exact removal of repeated passages by a depth-limited radix sort of suffixes.

A passage repeats if a window of 200 bytes starts at two places of the corpus.
Suffixes are told apart only through those 200 bytes, by digits of growing
depth; a suffix that is alone after a digit is finished, and those still equal
at full depth are the repeated windows.

* First digit: the smallest 48-byte hash in the window. Neighbouring suffixes
  share it, so a run of them is one row. Most runs are alone here.
* Second digit: the hash of the whole run. Equal runs repeat entirely, which
  settles copies and the inside of shared passages, summed up before a shuffle.
* Last digit: the hash of all 200 bytes, for the suffixes at the edges of
  passages only, each distinct run once.

Groups of one first digit are bounded: past ``GROUP_RUNS`` runs they are spread
by their last digit over all tasks.

Defined results: a null text is an empty text; texts shorter than the window
have no repeats; matches within a text and overlapping ones count; a repeated
id is read as one text that occurs again; an empty table gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.frames import written
from basketlens.tables import read_table

# Task code travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 200
#: Bytes of the first digit.
DIGIT = 48
#: Window starts handled at once; a position within them fits into 20 bits.
CHUNK = 500_000
POSITION = np.uint64((1 << 20) - 1)
#: Runs per group at the last digit.
GROUP_RUNS = 20_000

RUN = "digit long, run long, doc_id long, start long, count int"
EDGE = "digit long, doc_id long, start long, bytes binary"
SPAN = "doc_id long, start long, end long"
KEPT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class SubstringHashes:
    """Hashes of any substrings of some bytes, from one running sum."""

    BASE = 0x5851F42D4C957F2D

    def __init__(self) -> None:
        self.letters = _mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        for name, factor in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps))

    def read(self, data: np.ndarray) -> None:
        if len(data) >= len(self.powers):
            self._grow(2 * len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[data] * self.powers[: len(data)])])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def suffix_runs(data: np.ndarray, hashes: SubstringHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring window starts with the same first digit at the same place: digit, run hash, first start, count."""
    hashes.read(data)
    places = np.arange(len(data) - DIGIT + 1)
    least = (hashes.between(places, places + DIGIT) & ~POSITION) | places.astype(np.uint64)
    reach, width = 1, WINDOW - DIGIT + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    count = np.diff(np.append(first, len(least)))
    return least[first] >> np.uint64(20), hashes.between(first, first + count - 1 + WINDOW), first, count


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = SubstringHashes()
    for batch in batches:
        found = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) if text else ()
            for start in range(0, len(data) - WINDOW + 1, CHUNK):
                digit, run, first, count = suffix_runs(data[start : start + CHUNK + WINDOW - 1], hashes)
                found.append((digit.astype(np.int64), run.astype(np.int64), np.full(len(first), doc_id), first + start, count))
        if found:
            yield pd.DataFrame(dict(zip(("digit", "run", "doc_id", "start", "count"), map(np.concatenate, zip(*found)))))


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the chosen runs of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            data = text.encode("utf-8", "surrogatepass")
            rows += [(r["digit"], doc_id, r["start"], data[r["start"] : r["start"] + r["count"] - 1 + WINDOW]) for r in runs]
        yield pd.DataFrame(rows, columns=["digit", "doc_id", "start", "bytes"])


def _windows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and offset of every full window in the rows' bytes."""
    hashes = SubstringHashes()
    sizes = rows["bytes"].map(len).to_numpy()
    hashes.read(np.frombuffer(b"".join(rows["bytes"]), np.uint8))
    counts = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[row] + offset
    return hashes.between(starts, starts + WINDOW), row, offset


def _equal_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans covered by windows that occur at least twice in the rows."""
    value, row, offset = _windows(rows)
    _, which, times = np.unique(value, return_inverse=True, return_counts=True)
    again = times[which] > 1
    row, offset = row[again], offset[again]
    if not len(row):
        return pd.DataFrame({"doc_id": [], "start": [], "end": []}, dtype="int64")
    breaks = np.flatnonzero((row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(row)]]) - 1
    begin = rows["start"].to_numpy()[row[first]]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[first]], "start": begin + offset[first], "end": begin + offset[last] + WINDOW})


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            value, row, offset = _windows(batch)
            yield pd.DataFrame({"value": value.astype(np.int64), "doc_id": batch["doc_id"].to_numpy()[row], "start": batch["start"].to_numpy()[row] + offset})


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the spans of each text and cut them out."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data = text.encode("utf-8", "surrogatepass") if text else b""
            joined: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(end, joined[-1][1])
                else:
                    joined.append([start, end])
            starts = [0, *(end for _, end in joined)]
            ends = [*(start for start, _ in joined), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(starts, ends))
            rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in joined], kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``end`` in bytes) covered by repeated windows; they may overlap."""
    runs = texts.mapInPandas(_runs, RUN)
    shared = written(runs.groupBy("digit").count().filter("count > 1").select("digit"), "first-digits")
    equal = written(runs.join(shared, "digit"), "equal-first-digits")
    distinct = written(
        equal.groupBy("digit", "run").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "count")).alias("one")), "distinct-runs"
    )
    settled = equal.join(distinct.filter("times > 1").select("digit", "run"), ["digit", "run"])
    whole = settled.select("doc_id", "start", (F.col("start") + F.col("count") - 1 + WINDOW).alias("end"))

    open_digits = written(distinct.groupBy("digit").agg(F.count("*").alias("runs")).filter("runs > 1"), "open-digits")
    chosen = distinct.join(open_digits, "digit").select("one.doc_id", F.struct("digit", "one.start", "one.count").alias("x"))
    by_text = written(chosen.groupBy("doc_id").agg(F.collect_list("x").alias("runs")), "edge-runs")
    once = texts.filter(F.col("text").isNotNull())
    edges = written(once.join(by_text, "doc_id").select("doc_id", "text", "runs").mapInPandas(_edges, EDGE), "edges")

    crowded = written(open_digits.filter(F.col("runs") > GROUP_RUNS).select("digit"), "crowded-digits")
    groups = edges.count() // GROUP_RUNS + 1
    grouped = edges.join(crowded, "digit", "left_anti").withColumn("group", F.pmod(F.xxhash64("digit"), F.lit(groups)))
    near = grouped.groupBy("group").applyInPandas(_equal_windows, SPAN)
    single = edges.join(crowded, "digit", "left_semi").mapInPandas(_single_windows, "value long, doc_id long, start long")
    again = written(single.groupBy("value").count().filter("count > 1").select("value"), "equal-windows")
    spread = single.join(again, "value").select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))
    return whole.union(near).union(spread)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``n_bytes``, the removed ``spans`` and the ``kept`` bytes."""
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_windows(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = written(spans, "repeated-spans")
    return texts.join(found, "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(_without, KEPT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cut = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
