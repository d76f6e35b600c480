"""Removal of passages that an earlier document already holds, found with FM-indexes.

A passage repeats if its 13 words also start in a document with a smaller id.
The corpus is indexed in shards. Each shard is an FM-index: the words before
the sorted suffixes, in a wavelet tree of rank-counted bit vectors. Backward
search reads a window's words from last to first and narrows the interval of
suffixes that begin with them; a window whose interval still holds an earlier
document at full length is a repeat.

Searching every shard with every document would grow with the square of the
corpus. So passages are dealt out by content: all windows around the same
six-word phrase, the one with the smallest hash in each, go to one shard, and
equal ones meet there. Neighbouring windows share their phrase and travel as one run.

* Phrases that only one document has are finished at once. Most are.
* Of equal runs the earliest document's is indexed; the later ones repeat it.
* A phrase with very many different surroundings (the edges of a passage that
  much of the corpus shares) doesn't fit a shard. Its windows are then dealt
  out one by one, by all their words, which settles them in the same way.

Defined results: a null text is an empty text; repeats within a document, or
among rows that share an id, stay; rows with a null id are kept whole; an empty
table gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.frames import whole_text, written
from basketlens.llm.jaccard_links import WordHashes
from basketlens.tables import read_table

# Task code travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 13
#: Words of the phrase that decides a window's shard.
PHRASE = 6
#: Window starts handled at once; a position within them fits into 20 bits.
CHUNK = 500_000
POSITION = np.uint64((1 << 20) - 1)
#: Runs that a shard should hold. A phrase with more different runs is spread window by window.
SHARD_RUNS = 10_000

ROW = "doc_id long, mark long"
RUN = f"phrase long, run long, {ROW}, start long, count int"
PIECE = f"phrase long, crowded boolean, {ROW}, start long, words binary"
SPAN = f"{ROW}, start long, end long"
KEPT = "n_words long, n_removed long, kept string"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split() if text else []


def _word_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    words = _words(text)
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


class SequenceHashes:
    """Hashes of any stretches of a word sequence, from one running sum."""

    BASE = 0x5851F42D4C957F2D
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grown(self, factor: int, size: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    def read(self, words: np.ndarray) -> None:
        if len(words) >= len(self.powers):
            size = 2 * len(words) + 1
            self.powers, self.inverses = self._grown(self.BASE, size), self._grown(self.INVERSE, size)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[: len(words)])])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def phrase_runs(words: np.ndarray, hashes: SequenceHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows around the same phrase: phrase, hash of all their words, first start, count."""
    hashes.read(words)
    places = np.arange(len(words) - PHRASE + 1)
    least = (hashes.between(places, places + PHRASE) & ~POSITION) | places.astype(np.uint64)
    reach, width = 1, WINDOW - PHRASE + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    count = np.diff(np.append(first, len(least)))
    return least[first] >> np.uint64(20), hashes.between(first, first + count - 1 + WINDOW), first, count


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known, hashes = WordHashes(), SequenceHashes()
    for batch in batches:
        found = []
        for doc_id, mark, text in zip(batch["doc_id"], batch["mark"], batch["text"]):
            words = _word_hashes(text, known)
            for start in range(0, len(words) - WINDOW + 1, CHUNK):
                phrase, run, first, count = phrase_runs(words[start : start + CHUNK + WINDOW - 1], hashes)
                row = np.full(len(first), doc_id), np.full(len(first), mark)
                found.append((phrase.astype(np.int64), run.astype(np.int64), *row, first + start, count))
        if found:
            yield pd.DataFrame(dict(zip(("phrase", "run", "doc_id", "mark", "start", "count"), map(np.concatenate, zip(*found)))))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hashed words of the chosen runs of each text."""
    known = WordHashes()
    for batch in batches:
        rows = []
        for doc_id, mark, text, runs in zip(batch["doc_id"], batch["mark"], batch["text"], batch["runs"]):
            words = _word_hashes(text, known)
            for r in runs:
                rows.append((r["phrase"], r["crowded"], doc_id, mark, r["start"], words[r["start"] : r["start"] + r["count"] - 1 + WINDOW].tobytes()))
        yield pd.DataFrame(rows, columns=["phrase", "crowded", "doc_id", "mark", "start", "words"])


class BitRanks:
    """A bit vector that tells how many ones precede any place; the counts add half a bit to each bit."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits.astype(bool), bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts any symbol before any place of a sequence, level by level from the highest bit."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        self.levels = []
        for level in reversed(range(max(1, int(kinds - 1).bit_length()))):
            bits = symbols >> level & 1
            self.levels.append((level, BitRanks(bits)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        every = np.arange(kinds)
        self.first = self._sunk(every, np.zeros(kinds, np.int64))

    def _sunk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(places)
            places = np.where(symbols >> level & 1, bits.zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._sunk(symbols, places) - self.first[symbols]


class FMIndex:
    """An index of a word sequence for searches of up to ``WINDOW`` words. Symbol 0 ends a piece."""

    def __init__(self, symbols: np.ndarray) -> None:
        rank, width = symbols, 1
        while width < WINDOW:
            later = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))[: len(rank)]
            rank = np.unique(rank * (int(rank.max()) + 2) + later, return_inverse=True)[1]
            width *= 2
        #: Starts of the suffixes in sorted order.
        self.order = np.argsort(rank, kind="stable")
        kinds = int(symbols.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
        self.tree = WaveletTree(symbols[self.order - 1], kinds)

    def matches(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the windows at ``starts`` of a streamed sequence.

        Returns which of them occur more than once at full length, and their
        intervals of sorted suffixes. A window leaves the search as soon as a
        single suffix matches.
        """
        live, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for place in reversed(range(WINDOW)):
            symbol = symbols[starts[live] + place]
            low = self.smaller[symbol] + self.tree.count(symbol, low)
            high = self.smaller[symbol] + self.tree.count(symbol, high)
            again = high - low > 1
            live, low, high = live[again], low[again], high[again]
        return live, low, high


def _window_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every full window in pieces of the given numbers of words."""
    counts = sizes - WINDOW + 1
    piece = np.repeat(np.arange(len(sizes)), counts)
    return piece, np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)


def _search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Index the shard's pieces, stream them through it, and return the spans that an earlier document holds."""
    sizes = rows["words"].map(len).to_numpy() // 8
    end = bytes(8)
    symbols = np.unique(np.frombuffer(end.join(rows["words"]) + end, np.uint64), return_inverse=True)[1]
    first_word = np.cumsum(sizes + 1) - sizes - 1
    index = FMIndex(symbols)
    owners = rows["doc_id"].to_numpy()
    holders = np.append(np.repeat(owners, sizes + 1)[index.order], np.iinfo(np.int64).max)
    piece, offset = _window_starts(sizes)
    found, low, high = index.matches(symbols, first_word[piece] + offset)
    if len(found):
        lows, one, which = np.unique(low, return_index=True, return_inverse=True)
        least = np.minimum.reduceat(holders, np.column_stack([lows, high[one]]).ravel())[::2]
        found = found[least[which] < owners[piece[found]]]
    piece, offset = piece[found], offset[found]
    if not len(found):
        return pd.DataFrame({"doc_id": [], "mark": [], "start": [], "end": []}, dtype="int64")
    breaks = np.flatnonzero((piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(piece)]]) - 1
    row = rows.iloc[piece[first]]
    begin = row["start"].to_numpy()
    return pd.DataFrame({"doc_id": row["doc_id"].to_numpy(), "mark": row["mark"].to_numpy(), "start": begin + offset[first], "end": begin + offset[last] + WINDOW})


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of the pieces as a run of its own."""
    hashes = SequenceHashes()
    for batch in batches:
        if len(batch):
            sizes = batch["words"].map(len).to_numpy() // 8
            hashes.read(np.frombuffer(b"".join(batch["words"]), np.uint64))
            piece, offset = _window_starts(sizes)
            places = (np.cumsum(sizes) - sizes)[piece] + offset
            whole = hashes.between(places, places + WINDOW).astype(np.int64)
            row = batch.iloc[piece]
            yield pd.DataFrame({"phrase": whole, "run": whole, "doc_id": row["doc_id"], "mark": row["mark"], "start": row["start"] + offset, "count": 1})


def _with_owner(runs: DataFrame, purpose: str) -> DataFrame:
    """The runs with ``later``: whether an earlier document has an equal one."""
    first = runs.groupBy("phrase", "run").agg(F.min("doc_id").alias("owner"))
    return written(runs.join(first, ["phrase", "run"]).withColumn("later", F.col("doc_id") > F.col("owner")).drop("owner"), purpose)


def _later_spans(runs: DataFrame) -> DataFrame:
    return runs.filter("later").select("doc_id", "mark", "start", (F.col("start") + F.col("count") - 1 + WINDOW).alias("end"))


def earlier_repeats(texts: DataFrame) -> DataFrame:
    """Spans in words (``doc_id``, ``mark``, ``start``, ``end``) that earlier documents hold; they may overlap.

    ``mark`` tells apart texts that share a ``doc_id``.
    """
    runs = texts.mapInPandas(_runs, RUN)
    shared = runs.groupBy("phrase").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most").select("phrase")
    met = _with_owner(written(runs.join(written(shared, "shared-phrases"), "phrase"), "shared-runs"), "owned-runs")

    own = met.filter("not later")
    sizes = own.groupBy("phrase").agg(F.count("*").alias("runs"), F.min("run").alias("least"), F.max("run").alias("most")).filter("least < most")
    open_phrases = sizes.select("phrase", (F.col("runs") > SHARD_RUNS).alias("crowded"))
    chosen = own.join(open_phrases, "phrase").groupBy("doc_id", "mark").agg(F.collect_set(F.struct("phrase", "crowded", "start", "count")).alias("runs"))
    pieces = written(texts.join(chosen, ["doc_id", "mark"]).select("doc_id", "mark", "text", "runs").mapInPandas(_pieces, PIECE), "pieces")

    shards = pieces.count() // SHARD_RUNS + 1
    dealt = pieces.filter("not crowded").withColumn("shard", F.pmod(F.xxhash64("phrase"), F.lit(shards)))
    searched = dealt.groupBy("shard").applyInPandas(_search_shard, SPAN)
    single = _with_owner(pieces.filter("crowded").mapInPandas(_single_windows, RUN), "single-windows")
    return _later_spans(met).union(searched).union(_later_spans(single))


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Number of words, of removed words, and the rest joined by single spaces."""
    rows = []
    for text, begins, finishes in zip(texts, starts, ends):
        words = _words(text)
        kept, at = [], 0
        for start, end in zip(begins, finishes) if begins is not None else ():
            if start > at:
                kept += words[at:start]
            at = max(at, end)
        kept += words[at:]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def without_earlier_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text, its words joined by single spaces."""
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), whole_text(text).alias("text")).withColumn("mark", F.xxhash64("text"))
    spans = earlier_repeats(texts.filter(F.col("doc_id").isNotNull()))
    found = written(spans.groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")), "earlier-spans")
    cut_out = F.pandas_udf(_without, KEPT)
    cut = texts.join(found, ["doc_id", "mark"], "left").select("doc_id", cut_out("text", "spans.start", "spans.end").alias("x"))
    return cut.select("doc_id", "x.*")


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    cut = without_earlier_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
