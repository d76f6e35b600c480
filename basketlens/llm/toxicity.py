"""Toxicity scores from a learnt lexicon, met exactly or misspelt, in context.

The lexicon is learnt from labelled documents: words and word beginnings that
toxic documents use and clean ones do not. It is kept as a trie. A Levenshtein
automaton runs along the trie, so one pass over a word finds every entry
within one edit; its states are built when first needed and then reused.

Each match is weighed by the words around it. Quotation marks and reporting
verbs suggest that abuse is quoted, second-person words that it is meant. A
logistic model turns the weighed matches of a document into its score.

Fitting reads about ``fit_documents`` labelled documents, chosen by hash; copies
count once there. Scoring handles each text where it lies, without a shuffle.

Defined results: null and empty texts have no matches and get the lowest
score; repeated rows score alike; if the labelled documents lack one of the
labels, every score is 0; ids, languages and sources are never looked at.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.frames import sampled, shingles_of, whole_text, words_of
from basketlens.tables import read_table

# Task code travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„«»’‘…"
QUOTES = frozenset("\"“”„«»")
REPORTING = frozenset("said says wrote writes called calls quoted quote sagte schrieb dit écrit dijo escribió".split())
ADDRESSING = frozenset("you your you're u du dein ihr tu toi vous te tú usted".split())
#: Words looked at on either side of a match, and factors of a quoted and of an addressed one.
CONTEXT = 4
QUOTED, ADDRESSED = 0.4, 1.25
#: Words a task remembers before it starts afresh.
REMEMBERED = 400_000
FEATURES = "array<double>"


@dataclass(frozen=True)
class LexiconRules:
    """``fit_documents``: labelled documents to learn from, about.

    An entry needs ``min_documents`` toxic documents and ``min_precision`` of
    its documents toxic; the ``max_entries`` best supported ones are kept.
    Beginnings have ``stems`` letters. Entries from ``fuzzy_letters`` letters on
    may be misspelt.
    """

    fit_documents: int = 10_000
    min_documents: int = 4
    min_precision: float = 0.8
    max_entries: int = 2_000
    stems: tuple[int, ...] = (4, 5, 6, 7)
    fuzzy_letters: int = 5


class FuzzyLexicon:
    """A lexicon trie and the states of the Levenshtein automaton on it.

    Entries map a word, or a beginning followed by ``*``, to its weight.
    """

    def __init__(self, entries: dict[str, float], fuzzy_letters: int = 5):
        self.fuzzy_letters = fuzzy_letters
        self.children: list[dict[str, int]] = [{}]
        self.words: dict[int, tuple[float, int]] = {}
        self.stems: dict[int, float] = {}
        for entry, weight in entries.items():
            node = 0
            for letter in entry.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if entry.endswith("*"):
                self.stems[node] = weight
            else:
                self.words[node] = (weight, len(entry))
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.stem_hits: list[float] = []
        self.start = self._number({0: 0})

    def _number(self, places: dict[int, int]) -> int:
        """The state with these trie nodes and their edits so far; a skipped letter of the lexicon is an edit."""
        for node, edits in list(places.items()):
            if edits == 0:
                for child in self.children[node].values():
                    places.setdefault(child, 1)
        name = frozenset(places.items())
        number = self.numbers.get(name)
        if number is None:
            number = self.numbers[name] = len(self.states)
            self.states.append(places)
            self.moves.append({})
            self.stem_hits.append(max((self.stems[n] for n, edits in places.items() if edits == 0 and n in self.stems), default=0.0))
        return number

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            for other, child in self.children[node].items():
                if other == letter:
                    after[child] = min(edits, after.get(child, 2))
                elif edits == 0:
                    after[child] = min(1, after.get(child, 2))
            if edits == 0:
                after[node] = min(1, after.get(node, 2))
        return self._number(after) if after else -1

    def match(self, word: str) -> tuple[float, float]:
        """Weight of the best exact entry and of the best entry one edit away (0: none)."""
        if len(self.states) > 50_000:
            self._reset()
        state, exact = self.start, 0.0
        for letter in word:
            after = self.moves[state].get(letter)
            if after is None:
                after = self.moves[state][letter] = self._move(state, letter)
            if after < 0:
                return exact, 0.0
            state = after
            exact = max(exact, self.stem_hits[state])
        near = 0.0
        for node, edits in self.states[state].items():
            if node in self.words:
                weight, letters = self.words[node]
                if edits == 0:
                    exact = max(exact, weight)
                elif letters >= self.fuzzy_letters:
                    near = max(near, weight)
        return exact, near


class Remembered(dict):
    """Matches of the words seen so far, by the word as written; None for the many without one."""

    def __init__(self, lexicon: FuzzyLexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, token: str) -> tuple[float, float] | None:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.lexicon.match(token.strip(PUNCTUATION).lower())
        found = self[token] = found if any(found) else None
        return found


def context_factor(words: list[str], at: int) -> float:
    """Less than 1 for a quoted match, more for one that addresses somebody."""
    around = words[max(0, at - CONTEXT) : at + CONTEXT + 1]
    plain = {w.strip(PUNCTUATION).lower() for w in around}
    before, after = " ".join(words[max(0, at - CONTEXT) : at + 1]), " ".join(words[at : at + CONTEXT + 1])
    quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
    factor = QUOTED if quoted or plain & REPORTING else 1.0
    return factor * (ADDRESSED if plain & ADDRESSING else 1.0)


def evidence(text: str | None, remembered: Remembered) -> list[float]:
    """Strongest and summed weights of the exact and of the misspelt matches."""
    words = text.split() if text else []
    exact, near = [0.0], [0.0]
    for at in [i for i, word in enumerate(words) if remembered[word]]:
        factor = context_factor(words, at)
        weights = remembered[words[at]]
        exact.append(weights[0] * factor)
        near.append(weights[1] * factor if not weights[0] else 0.0)
    return [max(exact), math.log1p(sum(exact)), max(near), math.log1p(sum(near))]


def _evidence_column(lexicon: dict[str, float], fuzzy_letters: int, text: Column) -> Column:
    @F.pandas_udf(FEATURES)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        remembered = Remembered(FuzzyLexicon(lexicon, fuzzy_letters))
        for texts in batches:
            yield pd.Series([evidence(t, remembered) for t in texts])

    return found(text)


def learn_lexicon(labelled: DataFrame, rules: LexiconRules, text: str, label: str) -> dict[str, float]:
    """Entries with their weights, from counts over the documents of each label."""
    words = words_of(F.regexp_replace(F.lower(whole_text(text)), r"[^\p{L}\p{N}]+", " "))
    docs = labelled.select(F.col(label).cast("int").alias("toxic"), words.alias("words"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    docs = docs.withColumn("hashes", hashes).withColumn("identity", F.coalesce(F.array_min(shingles_of(F.col("hashes"), 5)), F.xxhash64("words")))
    docs = docs.dropDuplicates(["identity"])
    distinct = F.array_distinct("words")

    def stems(size: int) -> Column:
        return F.transform(F.filter(distinct, lambda w: F.length(w) >= size), lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    entries = F.array_distinct(F.concat(F.filter(distinct, lambda w: F.length(w) >= min(rules.stems)), *map(stems, rules.stems)))
    counts = docs.select("toxic", F.explode(entries).alias("entry")).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    precision = (F.col("toxic") + 0.5) / (F.col("all") + 1)
    good = counts.filter((F.col("toxic") >= rules.min_documents) & (precision >= rules.min_precision))
    rows = good.select("entry", "toxic", precision.alias("precision")).orderBy(F.desc("toxic"), F.desc(F.length("entry")), "entry").limit(rules.max_entries).collect()
    return _without_repeats({r["entry"]: (r["toxic"], r["precision"]) for r in rows})


def _without_repeats(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Drop beginnings that a longer entry replaces in nearly all documents, and beginnings that a kept shorter one covers.

    Whole words stay beside a kept beginning: only they can be met misspelt.
    """
    longest_first = sorted(found, key=lambda e: (-len(e.rstrip("*")), e.endswith("*")))
    support: dict[str, int] = {}
    for entry in longest_first:
        for size in range(1, len(entry.rstrip("*")) + 1):
            stem = entry[:size] + "*"
            if stem != entry:
                support[stem] = max(support.get(stem, 0), found[entry][0])
    kept = [e for e in longest_first if not (e.endswith("*") and support.get(e, 0) >= 0.9 * found[e][0])]
    stems = {e for e in kept if e.endswith("*")}
    covered = {e for e in stems for size in range(1, len(e) - 1) if e[:size] + "*" in stems}
    return {e: found[e][1] for e in kept if e not in covered}


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge @ weights
        weights += np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-6)) @ x + ridge, slope)
    return weights


def toxicity_score(labelled: DataFrame, rules: LexiconRules = LexiconRules(), text: str = "text", label: str = "toxic") -> Column:
    """Learn from labelled documents; returns the score of column ``text`` as an expression."""
    known = labelled.select(text, label).filter(F.col(label).isNotNull())
    share = rules.fit_documents / max(1, known.count())
    sample = known.filter(sampled(F.col(text), share))
    lexicon = learn_lexicon(sample, rules, text, label)
    found = _evidence_column(lexicon, rules.fuzzy_letters, F.col(text))
    rows = sample.select(F.col(label).cast("int").alias("label"), found.alias("found")).collect()
    labels = np.array([r["label"] for r in rows], dtype=float)
    if len(set(labels)) < 2:
        return F.lit(0.0)
    weights = fit_logistic(np.array([r["found"] for r in rows]), labels).tolist()
    products = F.zip_with(found, F.array(*map(F.lit, weights[:-1])), lambda f, w: f * w)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(weights[-1]), lambda total, x: total + x)))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out: its labels are never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    score = toxicity_score(docs.join(labels.filter(~held_out), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
