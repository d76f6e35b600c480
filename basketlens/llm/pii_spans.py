"""Personal data: candidate spans scored by gradient-boosted trees.

Two sets of generators read each text. The strict ones find e-mail addresses,
IP addresses, card and phone numbers by fixed formats; their spans are always
reported. The high-recall ones propose further, overlapping spans: addresses
spelt with "at" and "dot", dotted or spaced number groups, bare digit runs.
Boosted trees score the proposals from their format and the words around them.
They learn from the whole corpus itself. Strict e-mail addresses and phone numbers
are disguised in their surroundings, as spelt-out addresses and as national
numbers without plus sign; the proposals found there are personal data, as are
numbers that a word like "phone" introduces. Other proposals are not, but those
in the shape of a disguised span are of unknown kind and are left out. A
threshold calibrated for precision on held-back proposals selects the spans
that are added.

Only built-in functions and Spark's own tree learner run, on the JVM.

Defined results: a null text is an empty text without spans; repeated rows
each keep their spans; an empty table or one without proposals adds nothing;
other input columns are carried along untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.boosted_trees import BoostedTrees, fit_trees
from basketlens.llm.frames import whole_text, written
from basketlens.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_SPANS = "array<struct<start:int,end:int,value:string>>"

#: A name may begin where the last match ended or where no name character precedes.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Proposals: spelt-out addresses, and number groups of at least seven characters.
SPELT_EMAIL = r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]| at ) ?[a-z0-9-]++(?: ?(?:\(dot\)|\[dot\]| dot ) ?[a-z0-9-]++)++"
NUMBER = r"(?<![0-9])\(?[0-9][\x20().0-9/-]{5,}[0-9]"

FEATURES = ["length", "digits", "groups", "dots", "dashes", "spaces", "luhn", "small_parts", "after_plus", "in_word", "spelt", "phone_words", "card_words", "mail_words", "ip_words", "introduced", "domain_end"]
#: A word that says that a phone number follows, and the usual ends of host names.
INTRODUCED = r"(?:\btel|phone|\bcall|\bfax|\bmobile?)\.?(?: (?:no|nr|number))?[.:]? ?$"
DOMAIN_END = r"(?i)[^a-z](?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at)$"


@dataclass(frozen=True)
class SpanRules:
    """``precision``: what the added spans must reach on held-back proposals, of which at least ``least_proposals`` must pass the threshold."""

    precision: float = 0.99
    least_proposals: int = 100


def _spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point positions, from the matches and the gaps between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
    steps = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    return F.aggregate(steps, nothing, step, lambda seen: seen["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    backwards = F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != "")
    doubled = F.transform(backwards, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _small_parts(value: Column) -> Column:
    """Whether all dotted parts are numbers of at most 255."""
    return F.forall(F.split(value, r"\."), lambda p: F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.when(p.rlike("^0+$"), 0), F.lit(999)) <= 255)


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans by kind; the cheap look for ``@``, ``+`` or a digit spares most texts the patterns."""
    none = F.array().cast(_SPANS)
    numbers = text.rlike("[0-9]")
    return {
        "email": F.when(F.contains(text, F.lit("@")), _spans(text, EMAIL)).otherwise(none),
        "ip": F.when(numbers, F.filter(_spans(text, IP), lambda s: _small_parts(s["value"]))).otherwise(none),
        "card": F.when(numbers, F.filter(_spans(text, CARD), lambda s: F.length(_digits(s["value"])).between(16, 19) & _luhn(s["value"]))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(_spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15))).otherwise(none),
    }


def _proposals(text: Column) -> Column:
    """High-recall spans with their format and context features."""
    none = F.array().cast(_SPANS)
    spelt = F.when(text.rlike(r"(?i)[\x20(\[]dot[\x20)\]]"), _spans(text, SPELT_EMAIL)).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), _spans(text, NUMBER)).otherwise(none)

    def described(s: Column) -> Column:
        value = s["value"]
        before = F.lower(F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(F.lit(24), s["start"])))
        count = lambda characters: F.length(value) - F.length(F.translate(value, characters, ""))
        flags = {
            "length": F.length(value),
            "digits": count("0123456789"),
            "groups": F.size(F.split(value, "[^0-9]+")),
            "dots": count("."),
            "dashes": count("-"),
            "spaces": count(" "),
            "luhn": (count("0123456789") > 11) & _luhn(value),
            "small_parts": _small_parts(value),
            "after_plus": before.rlike(r"\+[0-9 (]*$"),
            "in_word": before.rlike(r"[\p{L}_=\"-]$"),
            "spelt": value.rlike("[A-Za-z]"),
            "phone_words": before.rlike(r"tel|phone|call|fax|mobil"),
            "card_words": before.rlike(r"card|visa|account|iban|pay"),
            "mail_words": before.rlike(r"mail|contact|write"),
            "ip_words": before.rlike(r"\bip\b|host|server|address"),
            "introduced": before.rlike(INTRODUCED) & count("0123456789").between(7, 15),
            "domain_end": value.rlike(DOMAIN_END),
        }
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), *(flag.cast("double").alias(name) for name, flag in flags.items()))

    return F.transform(F.concat(spelt, numbers), described)


def text_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input ``row``, the strict spans by kind in one array ``base``, and the ``proposals``."""
    body = docs.select(F.struct("*").alias("row"), whole_text(text).alias("body"))
    found = body.select("row", "body", *(spans.alias(kind) for kind, spans in strict_spans(F.col("body")).items()), _proposals(F.col("body")).alias("proposals"))

    def named(number: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select("row", "body", F.concat(*(named(n, kind) for n, kind in enumerate(KINDS))).alias("base"), "proposals")


def _overlaps(spans: Column, p: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))


def _disguised(body: Column, s: Column) -> Column:
    """A strict address or phone number in its surroundings, once in each of several forms without the marks of its format. Together the forms weigh 1."""
    value = F.substring(body, s["start"] + 1, s["end"] - s["start"])
    before = F.substring(body, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40)))
    name, host = F.regexp_extract(value, "^[^@]*", 0), F.regexp_extract(value, "@(.*)$", 1)
    spelt = [F.concat(name, F.lit(at), F.regexp_replace(host, r"\.", dot)) for at, dot in ((" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "))]
    national = F.regexp_replace(value, r"^\+(?:[0-9]{1,3}[\x20.-]+)?", "")
    groups = F.regexp_replace(national, "^[^0-9]+", "")
    numbers = [national, *(F.regexp_replace(groups, "[^0-9]+", mark) for mark in "- .")]

    def placed(forms: list[Column]) -> Column:
        after = F.substring(body, s["end"] + 1, F.lit(20))
        ends = [F.struct(F.concat(before, new, after).alias("text"), F.length(before).alias("start"), (F.length(before) + F.length(new)).alias("end"), F.lit(1 / len(forms)).alias("weight")) for new in forms]
        return F.array(*ends)

    split = groups.rlike("[0-9][^0-9]+[0-9]")
    return F.when(s["kind"] == KINDS.index("email"), placed(spelt)).when(split, placed(numbers)).otherwise(F.slice(placed(numbers), 1, 0))


def _shape(value: Column) -> Column:
    """The form of a number, or the end of a spelt-out address; usual ends of host names are alike."""
    return F.when(value.rlike(DOMAIN_END), "host").when(value.rlike("[A-Za-z]"), F.regexp_replace(F.lower(value), "^.*[^a-z0-9-]", "")).otherwise(F.regexp_replace(value, "[0-9]", "0"))


def labelled_proposals(docs: DataFrame, text: str = "text") -> DataFrame:
    """The features and ``weight`` of proposals that are known to be personal data (``label`` 1) or taken not to be (0).

    Proposals that overlap a strict span are left out: they are never added,
    so they must not count for the precision of those that are.
    """
    def described(p: Column) -> Column:
        return F.struct(p.alias("p"), _shape(F.substring(F.col("body"), p["start"] + 1, p["end"] - p["start"])).alias("shape"))

    marked = F.filter("base", lambda s: s["kind"].isin(KINDS.index("email"), KINDS.index("phone")))
    open_ones = F.filter("proposals", lambda p: ~_overlaps(F.col("base"), p))
    found = written(text_spans(docs, text).select(F.transform(open_ones, described).alias("plain"), F.flatten(F.transform(marked, lambda s: _disguised(F.col("body"), s))).alias("hidden")), "proposals")
    hidden = text_spans(found.select(F.explode("hidden").alias("x")).select("x.*"))
    within = F.filter("proposals", lambda p: (p["start"] < F.col("row.end")) & (F.col("row.start") < p["end"]))
    positive = written(hidden.select("row.weight", F.explode(F.transform(within, described)).alias("x")).select("weight", "x.*"), "disguised")
    shapes = positive.select("shape", F.lit(True).alias("unknown")).distinct()
    plain = found.select(F.explode("plain").alias("x")).select("x.*").join(shapes, "shape", "left").withColumn("label", F.col("p.introduced").cast("int"))
    return positive.select("p.*", F.lit(1).alias("label"), "weight").union(plain.filter("label = 1 or unknown is null").select("p.*", "label", F.lit(1.0)))


def fit_span_trees(docs: DataFrame, text: str = "text", rules: SpanRules = SpanRules()) -> tuple[BoostedTrees | None, float]:
    """Trees that tell personal data among the proposals, and the calibrated threshold.

    The trees learn from the proposals of all documents, and all proposals
    calibrate the threshold: each quarter is scored by trees that learnt from
    the other three. Proposals with equal features are counted and fitted as
    one weighted row, so the table to fit grows with the formats and not with
    the documents. Where no threshold reaches the wanted precision, or three
    quarters lack one of the labels, nothing is ever added.
    """
    proposed = labelled_proposals(docs.select(text), text).withColumn("part", F.pmod(F.xxhash64(*FEATURES, "start"), F.lit(4)))
    rows = written(proposed.groupBy("part", "label", *FEATURES).agg(F.count("*").alias("proposals"), F.sum("weight").alias("weight")), "proposal-formats")
    scored = []
    for part in range(4):
        others = fit_trees(rows.filter(F.col("part") != part), FEATURES, weight="proposals")
        if others is None:
            return None, 1.0
        scored.append(rows.filter(F.col("part") == part).select("label", "weight", "proposals", F.floor(others.probability(F.col) * 100).alias("score")))
    trees = fit_trees(rows, FEATURES, weight="proposals")
    counts = reduce(DataFrame.union, scored).groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"), F.sum("proposals").alias("proposals")).collect()
    threshold, right, total, proposals = 1.01, 0.0, 0.0, 0
    for row in sorted(counts, key=lambda r: -r["score"]):
        right, total, proposals = right + row["right"], total + row["all"], proposals + row["proposals"]
        if proposals >= rules.least_proposals and right >= rules.precision * total:
            threshold = row["score"] / 100
    return trees, threshold


def find_spans(docs: DataFrame, trees: BoostedTrees | None, threshold: float, text: str = "text") -> DataFrame:
    """The input ``row`` with the strict spans ``base`` and all spans ``spans``, as (kind, start, end) in that order.

    An added span never overlaps a strict one. Its kind follows from its format.
    """
    found = text_spans(docs, text)
    if trees is None:
        return found.select("row", "body", F.array_sort("base").alias("base"), F.array_sort("base").alias("spans"))
    chosen = F.filter("proposals", lambda p: (trees.probability(lambda name: p[name]) >= threshold) & ~_overlaps(F.col("base"), p))
    kind = lambda p: F.when(p["spelt"] > 0, 0).when((p["dots"] == 3) & (p["groups"] == 4) & (p["small_parts"] > 0), 1).when(p["digits"] >= 16, 2).otherwise(3)
    added = F.transform(chosen, lambda p: F.struct(kind(p).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.select("row", "body", F.array_sort("base").alias("base"), F.array_sort(F.concat("base", added)).alias("spans"))


def redact(docs: DataFrame, rules: SpanRules = SpanRules(), text: str = "text") -> DataFrame:
    """The documents with each found span replaced by its kind in angle brackets; overlapping spans share one mark."""
    trees, threshold = fit_span_trees(docs, text, rules)
    found = find_spans(docs, trees, threshold, text)
    marks = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, s: Column) -> Column:
        between = F.substring(F.col("body"), seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        fresh = s["start"] >= seen["at"]
        parts = F.when(fresh, F.concat(seen["parts"], F.array(between, F.get(marks, s["kind"])))).otherwise(seen["parts"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), parts.alias("parts"))

    cleaned = F.aggregate(by_start, nothing, step, lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(F.col("body"), seen["at"] + 1, F.length("body"))))
    return found.select("row", F.when(F.size("spans") > 0, cleaned).otherwise(F.col(f"row.{text}")).alias("cleaned")).select(
        *(F.col("cleaned").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns)
    )


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strict spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_spans(docs, *fit_span_trees(docs))

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")

    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
