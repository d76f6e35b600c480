"""Quality rules: text statistics and cross-document line frequency.

Lines that many different documents of one host share are boilerplate (menus,
notices, templates). Each line is normalised and hashed, the distinct
documents per host and line are counted, lines above the limit are removed,
and a document with too little left is rejected.

Copies and near copies count as one document, so a family of copies does not
turn its own prose into boilerplate. Each text keeps its smallest shingle
hashes. Texts that share one of the first few are compared by all of them,
which estimates how alike they are; pages that merely share a template stay
apart. Most texts share none and surely count by themselves. That bounds each
line's share from both sides, and copies are only sought if the bounds leave a
line undecided.

All of it is built-in column functions. Only hashes and counts are written and
shuffled, summed up before they move; texts stay in their partition. Verdicts
find their way back by host and text hash.

Defined results: a null text is an empty text (no words, fails the base rule);
a null host is a host of its own; repeated rows each get their own verdict; an
empty table gives an empty result; the input's other columns are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import components
from basketlens.llm.frames import sent_if_small, shingles_of, whole_text, words_of, written
from basketlens.tables import read_table

SYMBOLS = "[#*$%&|<>]"
GRAM = 5
#: Smallest shingle hashes kept per text; a likeness estimated from them has a standard error of 5 %.
SKETCH = 64
#: Those of them that bring texts together. Texts that are 75 % alike have none in common with a chance of one in a million.
MARKS = 10
#: Estimated likeness, in percent, from which two texts count as near copies.
PERCENT = 75


@dataclass(frozen=True)
class LineRules:
    """Limits of the quality rules.

    A line is boilerplate once it is in more than ``max_share`` of its host's
    distinct documents and in at least ``min_documents`` of them. A document
    needs ``min_words`` words, also after its boilerplate is gone, and at most
    ``max_repeated_percent`` of its words in repeated five-word windows.
    ``sent_lines`` and ``sent_texts`` bound the tables that are broadcast.
    """

    max_share: float = 0.05
    min_documents: int = 20
    min_words: int = 10
    max_repeated_percent: int = 20
    sent_lines: int = 1_000_000
    sent_texts: int = 1_000_000


def _repeated_words(placed: Column) -> Column:
    """Words inside five-word windows that occur at least twice.

    ``placed`` holds each window's hash and place, sorted, so equal windows are neighbours.
    """
    again = F.filter(placed, lambda v, i: (v["hash"] == F.get(placed, i + 1)["hash"]) | (v["hash"] == F.get(placed, i - 1)["hash"]))
    starts = F.sort_array(F.transform(again, lambda v: v["place"]))
    none = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-GRAM).cast("long").alias("last"))
    return F.aggregate(
        starts,
        none,
        lambda seen, p: F.struct((seen["covered"] + F.least(F.lit(GRAM), p - seen["last"])).alias("covered"), p.alias("last")),
        lambda seen: seen["covered"],
    )


def _line_words(lines: Column) -> Column:
    """Hash and number of words of each line. Lower case, digits alike, single spaces: a template filled with other numbers stays one line."""
    spaced = F.transform(lines, words_of)
    return F.transform(
        spaced, lambda words: F.struct(F.xxhash64(F.regexp_replace(F.lower(F.array_join(words, " ")), "[1-9]", "0")).alias("hash"), F.size(words).alias("words"))
    )


def text_signals(docs: DataFrame, key: str | None = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document its ``doc`` key, ``host``, ``identity`` (hash of the whole text) and the text statistics.

    Adds word counts, symbol counts, repeated lines and repeated words, the
    hashed ``lines`` with their word counts, and ``sketch``, the smallest
    shingle hashes. Without a ``key`` each text of a host is described once.
    """
    named = F.col(key) if key else F.lit(None).cast("long")
    read = docs.select(named.alias("doc"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), whole_text(text).alias("body"))
    split = read.select("*", words_of(F.col("body")).alias("words"), F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("all_lines"))
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    shingled = hashed.withColumn("shingles", shingles_of(F.col("hashes"), GRAM))
    distinct = shingled.withColumn("distinct", F.array_distinct("shingles"))
    smallest = F.slice(F.sort_array("distinct"), 1, SKETCH)
    # Most texts repeat no window and need no sorting.
    windows = F.transform("shingles", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place")))
    placed = F.when(F.size("distinct") < F.size("shingles"), F.sort_array(windows)).otherwise(F.array().cast("array<struct<hash:bigint,place:bigint>>"))
    return distinct.withColumn("placed", placed).select(
        "doc",
        "host",
        F.xxhash64("body").alias("identity"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("all_lines") - F.size(F.array_distinct("all_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("placed")).alias("n_repeat_words"),
        F.when(F.size("words") < GRAM, F.array(F.xxhash64("hashes"))).otherwise(smallest).alias("sketch"),
        _line_words(F.col("all_lines")).alias("lines"),
    )


def _alike(a: Column, b: Column) -> Column:
    """Estimated share of common shingles: how many of the smallest ones of both together are in both."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return 100 * F.size(F.array_intersect(F.array_intersect(a, b), both)) >= PERCENT * F.size(both)


def _resembling(signals: DataFrame) -> DataFrame:
    """Texts (``identity``) that share a mark with others, each with the smallest such text (``least``).

    Only these can have near copies. A text has at most one row per mark.
    """
    marked = signals.select("identity", F.explode(F.slice("sketch", 1, MARKS)).alias("mark"))
    shared = marked.groupBy("mark").agg(F.min("identity").alias("least"), F.max("identity").alias("most")).filter("least < most")
    return marked.join(shared.select("mark", "least"), "mark").select("identity", "least").distinct()


def _near_copies(signals: DataFrame, resembling: DataFrame) -> DataFrame:
    """The ``document`` that each resembling text counts as: the smallest text of its near copies."""
    sketches = signals.select("identity", "sketch").join(resembling.select("identity").distinct(), "identity", "left_semi").dropDuplicates(["identity"])
    sketches = written(sketches, "sketches")
    pairs = resembling.filter("least < identity").join(sketches, "identity")
    others = sketches.select(F.col("identity").alias("least"), F.col("sketch").alias("other"))
    links = pairs.join(others, "least").filter(_alike(F.col("sketch"), F.col("other"))).select(F.col("identity").alias("a"), F.col("least").alias("b"))
    return components(links).select(F.col("node").alias("identity"), F.col("component").alias("document"), F.lit(1).alias("settled"))


def _shared_lines(signals: DataFrame, known: DataFrame, rules: LineRules) -> DataFrame:
    """For each host and line, whether the line is ``surely`` and whether it is ``possibly`` boilerplate.

    ``known`` names the ``document`` that a text (``identity``) counts as, and
    whether that is ``settled`` (1) or it may yet turn out a copy (0). Texts
    not named there count by themselves. The null line stands for every
    document and so counts the host's distinct documents in the same pass.
    """
    lines = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("lines.hash"))
    texts = signals.select("host", "identity", lines.alias("lines")).join(sent_if_small(known, rules.sent_texts), "identity", "left")
    seen = texts.select("host", F.coalesce("document", "identity").alias("document"), F.coalesce("settled", F.lit(1)).alias("settled"), F.explode("lines").alias("line"))
    holders = seen.groupBy("host", "line", "document").agg(F.max("settled").alias("settled"))
    counts = holders.groupBy("host", "line").agg(F.sum("settled").alias("least"), F.count("*").alias("most")).filter(F.col("most") >= rules.min_documents)
    documents = counts.filter(F.col("line").isNull()).select("host", F.col("least").alias("least_documents"), F.col("most").alias("most_documents"))
    surely = (F.col("least") >= rules.min_documents) & (F.col("least") > rules.max_share * F.col("most_documents"))
    possibly = F.col("most") > rules.max_share * F.col("least_documents")
    return counts.filter(F.col("line").isNotNull()).join(documents, "host").select("host", "line", surely.alias("surely"), possibly.alias("possibly"))


def boilerplate_lines(signals: DataFrame, rules: LineRules) -> DataFrame:
    """``host`` and ``hash`` of the lines that too many of the host's distinct documents share."""
    resembling = written(_resembling(signals), "resembling-texts")
    open_texts = resembling.select("identity", F.col("identity").alias("document"), F.lit(0).alias("settled")).distinct()
    lines = written(_shared_lines(signals, open_texts, rules), "shared-lines")
    if not lines.filter("possibly and not surely").isEmpty():
        lines = _shared_lines(signals, written(_near_copies(signals, resembling), "near-copies"), rules)
    return lines.filter("surely").select("host", F.col("line").alias("hash"))


def judge_documents(
    docs: DataFrame, rules: LineRules = LineRules(), key: str | None = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """Every document (``doc``) with its statistics, ``base_failed``, ``own_words`` left without boilerplate, and ``kept``.

    A host has at most (lines per document) / ``max_share`` boilerplate lines,
    whatever its size, so one array holds them.
    """
    signals = written(text_signals(docs, key, text, host), "signals")
    found = written(boilerplate_lines(signals, rules), "boilerplate")
    by_host = found.groupBy("host").agg(F.collect_set("hash").alias("boilerplate"))
    judged = signals.join(F.broadcast(by_host) if found.count() <= rules.sent_lines else by_host, "host", "left")
    removed = F.aggregate(
        F.filter("lines", lambda line: F.array_contains("boilerplate", line["hash"])), F.lit(0), lambda total, line: total + line["words"]
    )
    base_failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    own_words = F.col("n_words") - F.coalesce(removed, F.lit(0))
    return judged.select(
        "doc", "host", "identity", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), own_words.alias("own_words")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("own_words") >= rules.min_words))


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass the rules, whole and with their own columns. Equal texts of a host share their verdict."""
    rejected = judge_documents(docs, rules, None, text, host).filter("not kept").select(F.col("host").alias("_host"), F.col("identity").alias("_identity")).distinct()
    rejected = sent_if_small(written(rejected, "rejected-texts"), rules.sent_texts)
    same = (F.coalesce(docs[host].cast("string"), F.lit("")) == F.col("_host")) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == F.col("_identity"))
    return docs.join(rejected, same, "left_anti")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict and text statistics of every document."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select(
        F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "own_words"
    )
