"""I-Match fingerprints: hashes of randomised subsets of a corpus lexicon.

The lexicon keeps the terms inside a band of inverse document frequency, so
neither everyday words nor one-off strings count. A random split of the
lexicon gives several small subsets; for each, the document's distinct terms
are sorted and hashed together. Equal texts agree everywhere, edited texts in
the subsets that the edit missed, unrelated texts almost nowhere.

Long texts would fill every subset with many terms, and any edit would change
all hashes. Each text therefore thins the lexicon by a power of two that
leaves about one term per subset. Two neighbouring thinnings are hashed, so
texts of somewhat different length share one.

The band is given as shares of the documents. That bounds the lexicon by
(terms per document) / (lowest share), whatever the size of the corpus, which
is why it may be broadcast. Everything is DataFrame functions.

Defined results: a null text is an empty text; all texts without words share
one fingerprint; texts with few terms in the band use all their terms; rows
that repeat their key are read as one text; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.frames import whole_text, words_of, written

#: Hex digits of one subset's hash, and what stands for a subset without terms.
DIGITS = 6
EMPTY = "-" * DIGITS


@dataclass(frozen=True)
class FingerprintRules:
    """``lowest_share`` to ``highest_share``: document frequencies of the band.

    ``subsets``: parts of the lexicon. ``full_terms``: distinct terms up to
    which a text is not thinned. ``least_terms``: terms in the band below which
    a text uses all its terms.
    """

    lowest_share: float = 0.0005
    highest_share: float = 0.05
    subsets: int = 24
    full_terms: int = 48
    least_terms: int = 8


def _terms(text: Column) -> Column:
    """Hashes of the distinct words, in lower case and without punctuation."""
    return F.array_distinct(F.transform(words_of(F.regexp_replace(F.lower(text), r"[\p{Punct}]+", " ")), lambda w: F.xxhash64(w)))


def fit_lexicon(docs: DataFrame, rules: FingerprintRules = FingerprintRules(), text: str = "text") -> DataFrame:
    """The terms (as hashes) of the band, counted over all documents."""
    total = docs.count()
    counts = docs.select(F.explode(_terms(whole_text(text))).alias("term")).groupBy("term").count()
    in_band = F.col("count").between(rules.lowest_share * total, max(1.0, rules.highest_share * total))
    return written(counts.filter(in_band).select("term"), "lexicon")


def fingerprints(texts: DataFrame, keys: list[str], lexicon: DataFrame, rules: FingerprintRules = FingerprintRules(), text: str = "text") -> DataFrame:
    """The ``keys`` of each text with its ``fingerprint``."""
    thinning = F.greatest(F.ceil(F.log2(F.size("terms") / F.lit(rules.full_terms))), F.lit(0)).cast("int")
    level = F.coalesce(thinning, F.lit(0))
    stays = lambda t, level: F.shiftrightunsigned(t, 32) % F.pow(F.lit(2), level).cast("long") == 0
    termed = texts.select(*keys, _terms(whole_text(text)).alias("terms")).withColumn("level", level)
    sampled = termed.select(*keys, "level", F.explode_outer(F.filter("terms", lambda t: stays(t, F.col("level")))).alias("term"))
    known = sampled.join(F.broadcast(lexicon.withColumn("known", F.lit(True))), "term", "left")
    grouped = known.groupBy(*keys).agg(
        F.max("level").alias("level"),
        F.collect_set(F.when(F.col("known"), F.col("term"))).alias("banded"),
        F.collect_set(F.when(F.col("known").isNull(), F.col("term"))).alias("others"),
    )
    used = F.sort_array(F.when(F.size("banded") < rules.least_terms, F.concat("banded", "others")).otherwise(F.col("banded")))

    def hashes(terms: str) -> Column:
        def one(subset: Column) -> Column:
            members = F.filter(terms, lambda t: F.pmod(t, F.lit(rules.subsets)) == subset)
            digest = F.right(F.lpad(F.hex(F.xxhash64(members)), 16, "0"), F.lit(DIGITS))
            return F.when(F.size(members) == 0, EMPTY).otherwise(digest)

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(rules.subsets - 1)), one), "")

    chosen = grouped.withColumn("used", used).withColumn("thinner", F.filter("used", lambda t: stays(t, F.col("level") + 1)))
    return chosen.select(*keys, F.concat_ws(":", F.col("level").cast("string"), hashes("used"), hashes("thinner")).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets on which two fingerprints agree, from 0 to 1, among those where either has terms."""
    level = lambda f: F.split_part(f, F.lit(":"), F.lit(1)).cast("int")
    common = F.greatest(level(a), level(b))

    def at(f: Column) -> Column:
        return F.split_part(f, F.lit(":"), common - level(f) + 2)

    def piece(hashes: Column, i: Column) -> Column:
        return F.substring(hashes, i * DIGITS + 1, F.lit(DIGITS))

    places = F.sequence(F.lit(0), (F.length(at(a)) / DIGITS - 1).cast("int"))
    pairs = F.transform(places, lambda i: F.struct(piece(at(a), i).alias("a"), piece(at(b), i).alias("b")))
    filled = F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    agreed = F.size(F.filter(filled, lambda p: p["a"] == p["b"]))
    near = F.coalesce(F.try_divide(agreed, F.size(filled)), F.lit(0.0))
    return F.when(a == b, 1.0).when(F.abs(level(a) - level(b)) > 1, 0.0).otherwise(near)
