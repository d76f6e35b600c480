"""URL filter: host and path rules, then boosted trees on the URL's own characters.

A rule names a host and the start of a path; it covers the host's subdomains,
and the longest matching rule decides. URLs without a rule go to
gradient-boosted trees that read lexical features only: lengths, depth, digit
ratio, hyphens, entropy of the host, parameters, and how often the host's
suffix was blocked among the labelled URLs.

Everything is column expressions in one projection; fitting reads a bounded
sample of the labelled URLs.

Defined results: a null URL or one without ``://`` has an empty host and path
and no rule, and the trees judge it by its (zero) features; repeated rows get
equal verdicts; without labelled URLs of both kinds everything is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.boosted_trees import BoostedTrees, fit_trees
from basketlens.llm.frames import sampled, sent_if_small, written
from basketlens.tables import read_table

#: (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Words that name unwanted trades; a host with one is a labelled example of a URL to block.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "spam")
#: Labelled URLs the trees are fitted on, about.
FIT_URLS = 50_000
#: Suffixes (last host labels) that are broadcast with their counts.
SENT_SUFFIXES = 100_000

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_labels", "hyphens", "digit_ratio", "host_digits",
    "parameters", "entropy", "suffix_blocked",
]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.try_divide(size - F.length(F.replace(text, c, F.lit(""))), size))
    return F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))


def url_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """The input ``row`` with host, path, suffix and the lexical features."""
    text = F.coalesce(F.col(url), F.lit(""))
    parts = urls.select(
        F.struct("*").alias("row"),
        text.alias("address"),
        F.translate(F.regexp_extract(text, _PARTS, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(text, _PARTS, 2).alias("path"),
    )
    return parts.select(
        "row",
        "host",
        "path",
        F.substring_index("host", ".", -1).alias("suffix"),
        F.length("address").alias("url_length"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        _count(F.col("path"), "/").alias("depth"),
        _count(F.col("host"), ".").alias("host_labels"),
        _count(F.col("host"), "-").alias("hyphens"),
        F.coalesce(F.try_divide(_count(F.col("address"), "0123456789"), F.length("address")), F.lit(0.0)).alias("digit_ratio"),
        _count(F.col("host"), "0123456789").alias("host_digits"),
        _count(F.col("address"), "=").alias("parameters"),
        F.coalesce(_entropy(F.col("host")), F.lit(0.0)).alias("entropy"),
    )


def _with_suffix_share(features: DataFrame, suffixes: DataFrame) -> DataFrame:
    known = features.join(sent_if_small(suffixes, SENT_SUFFIXES), "suffix", "left")
    return known.withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(0.5)))


def fit_url_filter(labelled: DataFrame, url: str = "url", label: str = "blocked", fit_urls: int = FIT_URLS) -> tuple[BoostedTrees | None, DataFrame]:
    """Fit on labelled URLs (``label`` 1: block): the trees and the table of suffix statistics.

    The suffix statistics cover every labelled URL; the trees are fitted on
    about ``fit_urls`` of them, chosen by hash.
    """
    rows = url_features(labelled.filter(F.col(label).isNotNull()), url).withColumn("label", F.col(f"row.{label}").cast("int"))
    suffixes = written(
        rows.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked")), "url-suffixes"
    )
    share = fit_urls / max(1, labelled.count())
    sample = rows.filter(sampled(F.col(f"row.{url}"), share))
    return fit_trees(_with_suffix_share(sample, suffixes), FEATURES), suffixes


def judge_urls(
    urls: DataFrame, trees: BoostedTrees | None, suffixes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url"
) -> DataFrame:
    """The input ``row`` with host, path, the deciding ``rule``, the trees' ``block_score`` and the ``verdict``."""
    ranked = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)

    def first(result) -> Column:
        """The result of the longest rule that fits."""
        fits = [
            F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path), F.lit(result(verdict, host, path)))
            for verdict, host, path in ranked
        ]
        return F.coalesce(*fits, F.lit(None).cast("string"))

    score = trees.probability(F.col) if trees else F.lit(0.0)
    return _with_suffix_share(url_features(urls, url), suffixes).select(
        "row",
        "host",
        "path",
        first(lambda verdict, host, path: host + path).alias("rule"),
        F.coalesce(first(lambda verdict, host, path: verdict), F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL; hosts that name an unwanted trade serve as labelled examples."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    host = F.regexp_extract("url", _PARTS, 1)
    named = host.rlike("(?i)(^|[.-])(" + "|".join(UNWANTED) + ")([.-]|$)")
    trees, suffixes = fit_url_filter(pages.filter(host != "").withColumn("blocked", named.cast("int")))
    return judge_urls(pages, trees, suffixes).select("row.page_id", "host", "path", "rule", "verdict", "block_score")
