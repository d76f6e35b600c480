"""Training features: pick, coerce, fence outliers, fit and apply the standardiser.

Training uses two features per landed line, quantity and unit price. The
order of the steps matters and is kept: fill and coerce every row, compute
the quartile fences on all rows (filled zeros included), drop rows outside
either fence, then fit the scaler on the rows that remain.

Everything here is a global aggregate (partial aggregation on every task,
one tiny final merge) or a row-local projection; only the fences and the
scaler statistics, a few numbers, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.numeric import parse_decimal
from basketlens.sources.model_store import Scaler

FEATURES = ("quantity", "price")
# Source column for each feature, preferred name first (names are case-sensitive).
FEATURE_SOURCES = {"quantity": ("Quantity", "quantity"), "price": ("UnitPrice", "price")}
QUARTILES = (0.25, 0.75)
FENCE_FACTOR = 1.5
# Rank accuracy of the approximate quartiles: 1 / 10000 of the rows.
APPROX_ACCURACY = 10_000


def select_features(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """(quantity, price) from Quantity/quantity and UnitPrice/price, values unchanged, after the ``keep`` columns."""
    cols = [F.col(c) for c in keep]
    for feat in FEATURES:
        src = next((c for c in FEATURE_SOURCES[feat] if c in df.columns), None)
        cols.append(F.col(f"`{src}`").alias(feat) if src else F.lit(None).cast("double").alias(feat))
    return df.select(*cols)


def coerce_numeric(features: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every value as a double: numbers kept, null/NaN/non-numeric text become 0. No row dropped."""
    out = [F.col(c) for c in keep]
    for feat in FEATURES:
        dtype = features.schema[feat].dataType
        if isinstance(dtype, T.StringType):
            value = parse_decimal(F.col(feat))
        else:
            value = F.col(feat).cast("double")
        out.append(F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)).alias(feat))
    return features.select(*out)


def training_points(landed: DataFrame, keep: tuple = ()) -> DataFrame:
    return coerce_numeric(select_features(landed, keep), keep)


@dataclass(frozen=True)
class _Bracket:
    """The values strictly between ``low`` and ``high`` (None: no limit), with their first rank and their number."""

    low: float | None
    high: float | None
    first: int
    end: int

    def holds(self, value: Column) -> Column:
        inside = value.isNotNull()
        if self.low is not None:
            inside = inside & (value > F.lit(self.low))
        return inside if self.high is None else inside & (value < F.lit(self.high))

    def fractions(self, rank: int) -> list[float]:
        """Where the rank lies within the bracket, and a little below and above."""
        middle = (rank - self.first + 0.5) / (self.end - self.first)
        return [min(1.0, max(0.0, middle + d)) for d in (-2.0 / APPROX_ACCURACY, 0.0, 2.0 / APPROX_ACCURACY)]

    def narrowed(self, value: float, below: int, upto: int, rank: int) -> _Bracket:
        """The part of the bracket on the rank's side of ``value``."""
        if upto <= rank and upto > self.first:
            return replace(self, low=value, first=upto)
        if rank < below < self.end:
            return replace(self, high=value, end=below)
        return self


def values_at_ranks(points: DataFrame, wanted: dict[tuple[str, int], int]) -> dict[tuple[str, int], float]:
    """Exact values at 0-based ranks of the sorted features; ``wanted`` maps (feature, rank) to the feature's row count.

    Approximate quantiles propose values near each rank, and counting the rows
    below and up to them shows which one holds it. A rank that none of them
    holds lies between two of them, a few thousandths of the rows at most, and
    is looked for there. Only the proposed values and their counts reach the
    driver.
    """
    found: dict[tuple[str, int], float] = {}
    brackets = {key: _Bracket(None, None, 0, rows) for key, rows in wanted.items()}
    while brackets:
        shared: dict[tuple[str, _Bracket], set[float]] = {}
        for (feat, rank), bracket in brackets.items():
            shared.setdefault((feat, bracket), set()).update(bracket.fractions(rank))
        proposals = points.agg(
            *[
                F.percentile_approx(F.when(b.holds(F.col(feat)), F.col(feat).cast("double")), F.array(*map(F.lit, sorted(at))), APPROX_ACCURACY)
                for (feat, b), at in shared.items()
            ]
        ).collect()[0]
        tried = sorted({(feat, v) for (feat, _), values in zip(shared, proposals) for v in values})
        counts = points.agg(
            *[F.count(F.when(test, 1)) for feat, v in tried for test in (F.col(feat) < F.lit(v), F.col(feat) <= F.lit(v))]
        ).collect()[0]
        for i, (feat, value) in enumerate(tried):
            below, upto = counts[2 * i], counts[2 * i + 1]
            for key in [k for k in brackets if k[0] == feat]:
                if below <= key[1] < upto:
                    found[key] = value
                    del brackets[key]
                else:
                    brackets[key] = brackets[key].narrowed(value, below, upto, key[1])
    return found


def exact_quantiles(points: DataFrame, feats: tuple = FEATURES, fractions: tuple = QUARTILES) -> tuple[int, dict]:
    """Exact quantiles, interpolated between the two ranks around position (n - 1) * f.

    Returns (rows, {(feature, fraction): value}); nulls are not counted in a
    feature's positions, and a feature without values has no quantiles.
    """
    rows, *sizes = points.agg(F.count(F.lit(1)), *[F.count(F.col(feat)) for feat in feats]).collect()[0]
    return rows, interpolated(dict(zip(feats, sizes)), fractions, lambda wanted: values_at_ranks(points, wanted))


def interpolated(sizes: dict[str, int], fractions: tuple, values_at: Callable[[dict], dict]) -> dict:
    """Quantiles of features with ``sizes`` values each; ``values_at`` finds the values at the ranks around them."""
    places = {(feat, f): (n - 1) * f for feat, n in sizes.items() if n for f in fractions}
    values = values_at({(feat, rank): sizes[feat] for (feat, _), at in places.items() for rank in (math.floor(at), math.ceil(at))})
    out = {}
    for (feat, f), at in places.items():
        low, high = values[feat, math.floor(at)], values[feat, math.ceil(at)]
        out[feat, f] = low if low == high else low + (at - math.floor(at)) * (high - low)
    return out


def iqr_bounds(points: DataFrame, exact: bool = True) -> DataFrame:
    """One row per feature: rows, q1, q3 and the fences q1 - 1.5 IQR, q3 + 1.5 IQR.

    Exact quartiles interpolate linearly at position (n - 1) * f of the sorted
    values (``exact_quantiles``: a few aggregate passes, nothing gathered in one
    task). ``exact=False`` uses ``percentile_approx`` alone, with a rank error
    of at most 1 / APPROX_ACCURACY of the rows.
    """
    spark = points.sparkSession
    if exact:
        n, q = exact_quantiles(points)
        rows = [(feat, n, q.get((feat, QUARTILES[0])), q.get((feat, QUARTILES[1]))) for feat in FEATURES]
        summary = spark.createDataFrame(rows, "feature string, rows bigint, q1 double, q3 double")
    else:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for feat in FEATURES:
            aggs.append(
                F.percentile_approx(F.col(feat), F.array(*[F.lit(f) for f in QUARTILES]), APPROX_ACCURACY).cast(
                    "array<double>"
                ).alias(feat)
            )
        per_feature = F.array(
            *[F.struct(F.lit(feat).alias("feature"), F.col(feat)[0].alias("q1"), F.col(feat)[1].alias("q3")) for feat in FEATURES]
        )
        summary = points.agg(*aggs).select("rows", F.inline(per_feature))
    iqr = F.col("q3") - F.col("q1")
    return summary.select(
        "feature",
        "rows",
        "q1",
        "q3",
        (F.col("q1") - F.lit(FENCE_FACTOR) * iqr).alias("low"),
        (F.col("q3") + F.lit(FENCE_FACTOR) * iqr).alias("high"),
    )


@dataclass(frozen=True)
class Fences:
    quantity: tuple  # (low, high)
    price: tuple

    def of(self, feat: str) -> tuple:
        return getattr(self, feat)


def fences_of(bounds: DataFrame) -> Fences:
    """Collect the two fence rows (one per feature)."""
    got = {r["feature"]: (r["low"], r["high"]) for r in bounds.select("feature", "low", "high").collect()}
    return Fences(got["quantity"], got["price"])


def inside_fences(fences: Fences) -> F.Column:
    cond = F.lit(True)
    for feat in FEATURES:
        low, high = fences.of(feat)
        if low is None:
            return F.lit(False)
        cond = cond & F.col(feat).between(F.lit(low), F.lit(high))
    return cond


def iqr_filter(points: DataFrame, fences: Fences) -> DataFrame:
    """Keep rows with low <= value <= high for both features; a value on a fence stays."""
    return points.where(inside_fences(fences))


def outlier_summary(points: DataFrame, fences: Fences) -> DataFrame:
    """Per feature: fences, rows strictly below / above them, and rows the filter keeps."""
    aggs = [F.count(F.when(inside_fences(fences), 1)).alias("kept")]
    for feat in FEATURES:
        low, high = fences.of(feat)
        aggs.append(F.count(F.when(F.col(feat) < F.lit(low), 1)).alias(f"{feat}_below"))
        aggs.append(F.count(F.when(F.col(feat) > F.lit(high), 1)).alias(f"{feat}_above"))
    summary = points.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(feat).alias("feature"),
                F.lit(fences.of(feat)[0]).cast("double").alias("low"),
                F.lit(fences.of(feat)[1]).cast("double").alias("high"),
                F.col(f"{feat}_below").alias("below"),
                F.col(f"{feat}_above").alias("above"),
                F.col("kept").alias("kept"),
            )
            for feat in FEATURES
        ]
    )
    return summary.select(F.inline(rows))


def scaler_stats(kept: DataFrame) -> DataFrame:
    """One row per feature: mean and population deviation (1 when the deviation is 0)."""
    aggs = []
    for feat in FEATURES:
        aggs += [F.avg(feat).alias(f"{feat}_mean"), F.stddev_pop(feat).alias(f"{feat}_std")]
    summary = kept.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(feat).alias("feature"),
                F.col(f"{feat}_mean").alias("mean"),
                F.when(F.col(f"{feat}_std") == 0, F.lit(1.0)).otherwise(F.col(f"{feat}_std")).alias("scale"),
            )
            for feat in FEATURES
        ]
    )
    return summary.select(F.inline(rows))


def scaler_of(stats: DataFrame) -> Scaler:
    got = {r["feature"]: (r["mean"], r["scale"]) for r in stats.collect()}
    return Scaler(got["quantity"][0], got["quantity"][1], got["price"][0], got["price"][1])


def standardize(points: DataFrame, scaler: Scaler, keep: tuple = ()) -> DataFrame:
    """(x - mean) / scale for both features."""
    return points.select(
        *keep,
        ((F.col("quantity") - F.lit(scaler.quantity_mean)) / F.lit(scaler.quantity_scale)).alias("quantity_scaled"),
        ((F.col("price") - F.lit(scaler.price_mean)) / F.lit(scaler.price_scale)).alias("price_scaled"),
    )


def dataset_profile(df: DataFrame) -> DataFrame:
    """Row count, column names in table order, and whether the table is empty."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        (F.col("row_count") == 0).alias("is_empty"),
    )
