"""Stored counts of the training values, so that retraining reads only new batches.

Training needs no landed line as such, only how often each pair of quantity
and price occurs in each landed batch. A stream counts them once, when a batch
is new, and commits the counts under its micro-batch's number: a repeated
micro-batch counts once. Retraining merges all counts. They hold far fewer rows
than the history, since quantities are whole and prices are cents.

Fences, scaler, slices and models follow from the counts as they follow from
the lines, up to the last digits of sums. Lines are read again only where a
slice ends within a batch: of these two batches at most, the files are read to
order their lines.

Defined results: missing and unreadable values count as 0, like in training;
repeated lines count each time; without any line there is nothing to train on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators import features, kmeans, slicing, training
from basketlens.sources.commits import commit, committed, read_all
from basketlens.sources.model_store import ModelStore, Scaler

COUNTS = "processed_time timestamp, file string, quantity double, price double, rows long"
#: Ranges that the distinct values of a feature are dealt into to find a rank.
RANGES = 200


def _add(batch: DataFrame, number: int, folder: str) -> None:
    if number in committed(batch.sparkSession, folder):
        return
    points = features.training_points(batch, keep=("processed_time", "file"))
    commit({"counts": points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("rows"))}, folder, number)


def take_in(landed: DataFrame, folder: str) -> None:
    """Count the values of every file of the landed stream that ``folder`` does not know yet."""
    located = landed.select("*", F.col("_metadata.file_path").alias("file"))
    writer = located.writeStream.foreachBatch(lambda batch, number: _add(batch, number, folder))
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def values_at_ranks(counts: DataFrame, wanted: dict[tuple[str, int], int]) -> dict[tuple[str, int], float]:
    """The values at 0-based ranks of the features, each value standing for its ``rows``.

    The distinct values are dealt into ranges of about equal size. Sums per
    range show where a rank lies, and only those ranges are summed value by value.
    """
    pairs = F.array(*[F.struct(F.lit(feat).alias("feature"), F.col(feat).alias("value"), "rows") for feat in features.FEATURES])
    values = counts.select(F.inline(pairs)).groupBy("feature", "value").agg(F.sum("rows").alias("rows")).cache()
    try:
        cuts = F.percentile_approx("value", F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)]), features.APPROX_ACCURACY)
        ranged = values.join(F.broadcast(values.groupBy("feature").agg(cuts.alias("cuts"))), "feature").select(
            "feature", "value", "rows", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range")
        )

        def asked(start: Column, end: Column) -> Column:
            """Whether a wanted rank lies from ``start`` up to ``end``."""
            return F.greatest(F.lit(False), *[(F.col("feature") == feat) & (start <= rank) & (end > rank) for feat, rank in wanted])

        before = F.sum("rows").over(Window.partitionBy("feature").orderBy("range")) - F.col("rows")
        sums = ranged.groupBy("feature", "range").agg(F.sum("rows").alias("rows")).withColumn("before", before)
        holding = sums.where(asked(F.col("before"), F.col("before") + F.col("rows"))).select("feature", "range", "before")
        upto = F.sum("rows").over(Window.partitionBy("feature", "range").orderBy("value"))
        ends = ranged.join(F.broadcast(holding), ["feature", "range"]).withColumn("end", F.col("before") + upto)
        found = ends.where(asked(F.col("end") - F.col("rows"), F.col("end"))).collect()
    finally:
        values.unpersist()
    return {(feat, rank): r["value"] for feat, rank in wanted for r in found if r["feature"] == feat and r["end"] - r["rows"] <= rank < r["end"]}


def fences_of(counts: DataFrame, rows: int) -> features.Fences:
    """The outlier fences of all counted lines."""
    quartiles = features.interpolated(dict.fromkeys(features.FEATURES, rows), features.QUARTILES, lambda wanted: values_at_ranks(counts, wanted))
    fences = {}
    for feat in features.FEATURES:
        low, high = (quartiles[feat, f] for f in features.QUARTILES)
        reach = features.FENCE_FACTOR * (high - low)
        fences[feat] = (low - reach, high + reach)
    return features.Fences(**fences)


def scaler_of(kept: DataFrame) -> Scaler:
    """Mean and population deviation (1 when it is 0) of the counted lines."""
    means = kept.agg(*[F.try_divide(F.sum(F.col(f) * F.col("rows")), F.sum("rows")) for f in features.FEATURES]).first()
    spread = [F.try_divide(F.sum(F.col("rows") * (F.col(f) - F.lit(m)) ** 2), F.sum("rows")) for f, m in zip(features.FEATURES, means)]
    scales = [None if v is None else math.sqrt(v) or 1.0 for v in kept.agg(*spread).first()]
    return Scaler(means[0], scales[0], means[1], scales[1])


def _sliced(kept: DataFrame, landed: DataFrame, fences: features.Fences) -> tuple[DataFrame, int]:
    """Counts by ``first_slice`` and the number of kept lines."""
    time = slicing.batch_time(F.col("processed_time"))
    plan = slicing.plan_slices(kept.groupBy(time.alias("_bt")).agg(F.sum("rows").alias("_n")))
    columns = [*features.FEATURES, "rows", "first_slice"]
    if not plan.straddling:
        return kept.withColumn("first_slice", plan.by_batch(time)).select(*columns), plan.n
    within = plan.in_straddling(time)
    files = [r["file"] for r in kept.where(within).select("file").distinct().collect()]
    # Spark leaves out the other files before it reads any.
    lines = landed.where(F.col("_metadata.file_path").isin(files) & within)
    points = features.iqr_filter(training.landing_ordered_points(lines), fences)
    order = [c for c in training.ORDER_COLS if c in points.columns]
    ordered = plan.ordered(points, order, list(features.FEATURES)).withColumn("rows", F.lit(1).cast("long"))
    whole = kept.where(~within).withColumn("first_slice", plan.by_batch(time))
    return whole.select(*columns).unionByName(ordered.select(*columns)), plan.n


def retrain(landed: DataFrame, folder: str, store_folder: str) -> ModelStore:
    """Fit, score and store one model per nested slice from the counts in ``folder``.

    ``landed`` is the history as a scan of files, of which only those that a slice ends in are read.
    """
    counts = read_all(landed.sparkSession, folder, "counts", COUNTS)
    rows = counts.agg(F.sum("rows")).first()[0]
    if not rows:
        raise training.EmptyTrainingData("no landed rows to train on")
    fences = fences_of(counts, rows)
    kept = features.iqr_filter(counts, fences)
    scaler = scaler_of(kept)
    sliced, n = _sliced(kept, landed, fences)
    scaled = features.standardize(sliced, scaler, keep=("first_slice", "rows"))
    weighted = scaled.groupBy("first_slice", kmeans.QS, kmeans.PS).agg(F.sum("rows").cast("double").alias(kmeans.W))
    return training.fit_slices(weighted, n, scaler, store_folder)
