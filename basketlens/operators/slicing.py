"""Landing-order positions and the three nested training slices.

Numbering rows in a global order must not send every row to one task (an
unpartitioned ``row_number`` window does). Instead the rows are sorted with a
range-partitioned shuffle, each row takes its place inside its partition, the
result is checkpointed so the partitioning is fixed, and each partition's
offset is the running total of the row counts of the partitions before it.
Only one number per partition is aggregated in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.schemas import TRANSACTION_FIELDS

# Landing order: batch time, then every field, ascending with nulls first.
LANDING_ORDER = ["processed_time"] + TRANSACTION_FIELDS
# monotonically_increasing_id puts the partition id above bit 33.
_PARTITION_SHIFT = 33
SLICES = 3
MIN_SLICE_ROWS = 3
MAX_CLUSTERS = 3


def number_rows(df: DataFrame, order: list, keep: list | None = None, seed: int = 7) -> DataFrame:
    """Add ``position``: the 0-based place of each row in the given order.

    Rows equal in every order column are interchangeable; a random last key
    spreads such repeats over partitions so one hot value cannot pile up in
    one task. Only ``keep`` columns (default: all) are carried past the sort.
    Returns a checkpointed frame (lineage cut in the shared checkpoint
    folder), so positions stay fixed if an executor is lost.
    """
    kept = keep if keep is not None else df.columns
    ordered = (
        df.withColumn("_tie", F.rand(seed))
        .orderBy(*[F.col(c).asc_nulls_first() for c in order], "_tie")
        .select(
            *kept,
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT)).alias("_local"),
        )
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("position", F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def slice_of(position: Column, n: Column) -> Column:
    """1 for the first third (s = n // 3 rows), 2 for the second, 3 for the rest."""
    s = F.floor(n / F.lit(SLICES))
    return F.when(position < s, F.lit(1)).when(position < F.lit(2) * s, F.lit(2)).otherwise(F.lit(3))


def prefix_slices(numbered: DataFrame, n: int) -> DataFrame:
    """Tag numbered rows with ``first_slice``; slice i holds all rows with first_slice <= i."""
    return numbered.withColumn("first_slice", slice_of(F.col("position"), F.lit(n)).cast("int"))


def slice_sizes(n: int) -> list[tuple[str, int]]:
    """(model name, rows) of each nested slice: s, 2s and n with s = n // 3."""
    s = n // SLICES
    return [(f"model_{i}", s * i if i < SLICES else n) for i in range(1, SLICES + 1)]


def slice_guard(counted: DataFrame) -> DataFrame:
    """From a one-row frame with column ``n``: one row per slice, trained when it has >= 3 rows."""
    s = F.floor(F.col("n") / F.lit(SLICES))
    entries = []
    for i in range(1, SLICES + 1):
        size = (s * F.lit(i)) if i < SLICES else F.col("n")
        entries.append(F.struct(F.lit(f"model_{i}").alias("model"), size.cast("long").alias("data_size")))
    trained = F.col("data_size") >= MIN_SLICE_ROWS
    return counted.select(F.inline(F.array(*entries))).select(
        "model",
        "data_size",
        trained.alias("trained"),
        F.when(trained, F.least(F.lit(MAX_CLUSTERS), F.col("data_size")).cast("int")).alias("clusters"),
    )


# Stands in for a null batch time: nulls sort first, and a real time equal to
# this one falls in the same batch, which is then ordered row by row anyway.
_EARLIEST = "1900-01-01 00:00:00"


@dataclass(frozen=True)
class SlicePlan:
    """The slice of each landing batch, from the number of rows per batch.

    ``ends`` maps a slice to the batch that holds its last row: the batch's
    time, and the rows up to the batch's begin and end. An empty slice has none.
    """

    n: int
    ends: dict

    @property
    def straddling(self) -> list:
        """The batches that a slice ends within; only these need an order of their rows."""
        return sorted({end for i, end in self.ends.items() if end[2] != self._bound(i)})

    def _bound(self, i: int) -> int:
        return self.n // SLICES * i

    def by_batch(self, time: Column) -> Column:
        """``first_slice`` of the rows of any other batch."""
        found = F.lit(SLICES)
        for i in sorted(self.ends, reverse=True):
            key, _, end = self.ends[i]
            upto = time <= F.lit(key) if end == self._bound(i) else time < F.lit(key)
            found = F.when(upto, F.lit(i)).otherwise(found)
        return found.cast("int")

    def in_straddling(self, time: Column) -> Column:
        return time.isin([key for key, _, _ in self.straddling])

    def ordered(self, rows: DataFrame, order: list, keep: list) -> DataFrame:
        """``keep`` and ``first_slice`` of the rows of the straddling batches."""
        numbered = number_rows(rows.withColumn("_bt", batch_time(F.col(order[0]))), order, keep=keep + ["_bt"])
        # Positions run over the straddling batches in order; shift each batch to its global start.
        shift, seen = F.lit(0), 0
        for key, start, end in self.straddling:
            shift = F.when(F.col("_bt") == F.lit(key), F.lit(start - seen)).otherwise(shift)
            seen += end - start
        return numbered.select(*keep, slice_of(F.col("position") + shift, F.lit(self.n)).cast("int").alias("first_slice"))


def batch_time(time: Column) -> Column:
    return F.coalesce(time, F.lit(_EARLIEST).cast("timestamp"))


def plan_slices(counts: DataFrame) -> SlicePlan:
    """Plan the slices from one row per batch: its time ``_bt`` and row count ``_n``."""
    running = counts.select(
        "_bt",
        "_n",
        F.sum("_n").over(Window.orderBy("_bt").rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    s = F.floor(F.col("_total") / F.lit(SLICES))
    holds = F.lit(False)
    for i in range(1, SLICES):
        holds = holds | (((F.col("_end") - F.col("_n")) < s * i) & (F.col("_end") >= s * i))
    # One row for the total, plus the batches holding the last row of a prefix.
    found = running.where(holds | (F.col("_end") == F.col("_total"))).collect()
    n = int(found[0]["_total"]) if found else 0
    ends = {}
    for r in found:
        for i in range(1, SLICES):
            if r["_end"] - r["_n"] < n // SLICES * i <= r["_end"]:
                ends[i] = (r["_bt"], r["_end"] - r["_n"], r["_end"])
    return SlicePlan(n, ends)


def slice_membership(df: DataFrame, order: list, keep: list) -> tuple[DataFrame, int]:
    """``first_slice`` of every row without sorting all rows; also the row count n.

    The first order column is a coarse batch key (the landing time). Rows are
    counted per batch (partial aggregation, one row per batch), and the
    running counts show which batch holds the last row of each slice. Rows of
    every other batch get their slice from the batch key alone; only the at
    most two batches that straddle a slice boundary are numbered row by row
    (one ``number_rows`` over both). The result equals slicing the full
    numbering.
    """
    keyed = df.withColumn("_bt", batch_time(F.col(order[0])))
    plan = plan_slices(keyed.groupBy("_bt").agg(F.count(F.lit(1)).alias("_n")))
    if not plan.straddling:
        return keyed.select(*keep, plan.by_batch(F.col("_bt")).alias("first_slice")), plan.n
    within = plan.in_straddling(F.col("_bt"))
    plain = keyed.where(~within).select(*keep, plan.by_batch(F.col("_bt")).alias("first_slice"))
    return plain.unionByName(plan.ordered(keyed.where(within), order, keep)), plan.n
