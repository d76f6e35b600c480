"""Returned units and the purchases they undo, first in, first out.

Units bought and units returned are numbered in the order of time. A running
total says how many returned units found a purchase. As each of them undoes the
oldest unit still held, the n-th matched return undoes the n-th unit bought, and
matching becomes an overlap of two rows of intervals.

Running totals are taken within a day first and then over the days, and overlaps
within blocks of units, so a customer with very many lines of one product does
not fill one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["CustomerID", "StockCode"]
#: Units of a block whose purchases and returns are laid over each other in one group.
BLOCK_UNITS = 10_000


def _movements(lines: DataFrame) -> DataFrame:
    """Units that an invoice bought or returned of a product at one time."""
    known = lines.where((F.col("CustomerID") != "") & (F.col("Quantity") != 0))
    units = F.abs(F.col("Quantity").cast("bigint"))
    return known.groupBy(*PRODUCT, "invoice_time", (F.col("Quantity") < 0).alias("returned"), "InvoiceNo").agg(F.sum(units).alias("units"))


def _matched(movements: DataFrame) -> DataFrame:
    """Each movement with the units it takes: ``start`` to ``end`` among those bought, or among the matched returns.

    ``lost`` counts returned units without a purchase. The excess of returns over
    purchases rises to a new height by exactly these units.
    """
    day = F.to_date(F.date_format("invoice_time", "yyyy-MM-dd"))
    buys = F.when(F.col("returned"), 0).otherwise(F.col("units"))
    change = F.when(F.col("returned"), F.col("units")).otherwise(-F.col("units"))
    in_order = Window.partitionBy(*PRODUCT, "day").orderBy("invoice_time", "returned", "InvoiceNo")
    so_far, earlier = (in_order.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    within = (
        movements.withColumn("day", day)
        .withColumns({"bought": F.sum(buys).over(so_far), "excess": F.sum(change).over(so_far)})
        .withColumn("height", F.max("excess").over(earlier))
    )
    days = within.groupBy(*PRODUCT, "day").agg(F.sum(buys).alias("day_bought"), F.sum(change).alias("day_excess"), F.max("excess").alias("day_height"))
    past = Window.partitionBy(*PRODUCT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        days.withColumns({f"past_{c}": F.coalesce(F.sum(f"day_{c}").over(past), F.lit(0)) for c in ("bought", "excess")})
        .withColumn("past_height", F.greatest(F.lit(0), F.max(F.col("past_excess") + F.col("day_height")).over(past)))
        .select(*PRODUCT, "day", "past_bought", "past_excess", "past_height")
    )
    bought, excess = F.col("past_bought") + F.col("bought"), F.col("past_excess") + F.col("excess")
    height = F.greatest("past_height", F.col("past_excess") + F.col("height"))
    lost = F.when(F.col("returned"), F.greatest(F.lit(0), excess - height)).otherwise(0)
    end = F.when(F.col("returned"), bought + excess - height - lost).otherwise(bought)
    placed = within.join(before, [*PRODUCT, "day"]).select(*PRODUCT, "InvoiceNo", "returned", "units", lost.alias("lost"), end.alias("end"))
    return placed.withColumn("start", F.col("end") - F.col("units") + F.col("lost"))


def _blocks(intervals: DataFrame) -> DataFrame:
    """Intervals ``start`` to ``end`` cut at the block borders."""
    block = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_UNITS), F.floor((F.col("end") - 1) / BLOCK_UNITS)))
    cut = intervals.withColumn("block", block)
    border = F.col("block") * BLOCK_UNITS
    return cut.withColumns({"start": F.greatest("start", border), "end": F.least("end", border + BLOCK_UNITS)})


def _laid_over(intervals: DataFrame) -> DataFrame:
    """The units that each return shares with each purchase, in one pass over every block."""
    in_order = Window.partitionBy(*PRODUCT, "block").orderBy("start", "returned")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def latest(returned: bool) -> Column:
        return F.last(F.when(F.col("returned") == returned, F.struct("InvoiceNo", "end")), ignorenulls=True).over(so_far)

    pieces = _blocks(intervals).withColumns({"next": F.lead("start").over(in_order), "purchase": latest(False), "return": latest(True)})
    units = F.least("next", "purchase.end", "return.end") - F.col("start")
    shared = F.col("purchase").isNotNull() & F.col("return").isNotNull() & (units > 0)
    return pieces.where(shared).select(
        *PRODUCT, F.col("return.InvoiceNo").alias("return_invoice"), F.col("purchase.InvoiceNo").alias("purchase_invoice"), units.alias("units")
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Units that each return undoes of each purchase; units without an earlier purchase have a null ``purchase_invoice``.

    ``lines`` are those of the curated history. A customer's product is matched
    alone, in order of ``invoice_time``; at equal times purchases come first, then
    the lower invoice number. Lines without a customer or a quantity are left out.
    """
    matched = _matched(_movements(lines))
    found = _laid_over(matched.where(F.col("end") > F.col("start")))
    unmatched = matched.where(F.col("lost") > 0).select(
        *PRODUCT, F.col("InvoiceNo").alias("return_invoice"), F.lit(None).cast("string").alias("purchase_invoice"), F.col("lost").alias("units")
    )
    return found.unionByName(unmatched).groupBy(*PRODUCT, "return_invoice", "purchase_invoice").agg(F.sum("units").alias("units"))
