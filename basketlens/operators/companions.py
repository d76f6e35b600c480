"""Products bought together: for each product, the others most often on the same invoice.

A basket is the set of distinct products on one invoice. Baskets are joined to
themselves on the invoice, each pair of products once, and the pairs are
counted before they are shuffled. Only counts per pair of products are ranked,
so the last steps depend on the catalogue and not on the number of invoices.

For customers, groups of them meet parts of the pairs. A task adds up the pairs
of each of its customers and hands on their best candidates only, so that the
sums of all customers and products are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import stored

COMPANIONS = 5
#: Added to a product's baskets when its fit to a customer is judged.
DAMPING = 10
#: Lines that sell a product on an invoice.
SOLD = "InvoiceNo <> '' AND StockCode <> '' AND Quantity > 0"

#: Pairs of products that each group of customers gets in one piece; more of them are parted by candidate.
BROADCAST_PAIRS = 2_000_000
#: Pairs of products in each part.
PAIRS_PER_TASK = 1_000_000
#: Products of customers that make up a group of customers.
OWNED_PER_TASK = 5_000_000


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (InvoiceNo, StockCode) of the sold lines; returns and lines without an id are left out."""
    return lines.where(SOLD).select("InvoiceNo", "StockCode").distinct()


def shared_baskets(held: DataFrame) -> DataFrame:
    """For each product, every other one on the same invoices, with ``baskets_together``."""
    others = held.withColumnRenamed("StockCode", "companion")
    pairs = (
        held.join(others, "InvoiceNo")
        .where(F.col("StockCode") < F.col("companion"))
        .groupBy("StockCode", "companion")
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    both_ways = F.array(
        F.struct(F.col("StockCode"), F.col("companion")),
        F.struct(F.col("companion").alias("StockCode"), F.col("StockCode").alias("companion")),
    )
    return pairs.select("baskets_together", F.inline(both_ways))


def recommend_companions(lines: DataFrame, top: int = COMPANIONS) -> DataFrame:
    """The ``top`` companions of each product by shared baskets, ties in code-point order.

    ``share`` is the part of the product's baskets that hold the companion. A
    product that is never bought with another one has no row.
    """
    held = baskets(lines)
    by_rank = Window.partitionBy("StockCode").orderBy(F.desc("baskets_together"), "companion")
    ranked = (
        shared_baskets(held)
        .withColumn("rank", F.row_number().over(by_rank))
        .where(F.col("rank") <= top)
    )
    holders = held.groupBy("StockCode").agg(F.count(F.lit(1)).alias("holders"))
    return ranked.join(holders, "StockCode").select(
        "StockCode", "rank", "companion", "baskets_together", (F.col("baskets_together") / F.col("holders")).alias("share")
    )


def _each_below(n: int) -> Column:
    """One row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))


def _best_fits(top: int, damping: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds the ``top`` candidates of each customer of a group among one part of the pairs."""

    def fits(customers: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("product")
        product, together = pairs["product"].to_numpy("int64"), pairs["baskets_together"].to_numpy("float64")
        candidates, place = np.unique(pairs["companion"].to_numpy("int64"), return_inverse=True)
        # A product's pair with itself holds all its baskets. It rules the product out for those who own it.
        itself = product == candidates[place]
        damped = np.empty(len(candidates))
        damped[place[itself]] = together[itself] + damping
        together = np.where(itself, -np.inf, together)
        found = []
        for customer, owned in zip(customers["customer_id"], customers["products"]):
            spans = [slice(*ends) for ends in zip(np.searchsorted(product, owned), np.searchsorted(product, owned, "right"))]
            shared = np.bincount(np.concatenate([place[s] for s in spans]), np.concatenate([together[s] for s in spans]), len(candidates))
            affinity = shared / damped
            best = np.flatnonzero(affinity > 0)
            if len(best) > top:
                best = best[affinity[best] >= np.partition(affinity[best], -top)[-top]]
            best = best[np.argsort(-affinity[best], kind="stable")][:top]
            found += [(customer, candidates[i], affinity[i]) for i in best]
        return pd.DataFrame(found, columns=["customer_id", "product", "affinity"])

    return fits


def recommend_to_customers(lines: DataFrame, top: int = COMPANIONS, damping: int = DAMPING) -> DataFrame:
    """The ``top`` products that each customer hasn't bought and that best fit those they have.

    ``affinity`` adds up the baskets that a product shares with each of the
    customer's own ones, divided by its own number of baskets plus ``damping``,
    so that a product sold once or twice does not come first. Ties go by stock
    code. Customers whose ids differ by a trailing '.0' are one. One whose
    products were never bought with another has no row.
    """
    # Numbers in the order of the stock codes stand for the products.
    codes = lines.where(SOLD).select("StockCode").distinct().orderBy("StockCode")
    catalogue = stored(codes.withColumn("product", F.monotonically_increasing_id()), "catalogue")
    sold = lines.where(SOLD).join(catalogue, "StockCode")
    held = sold.groupBy("InvoiceNo").agg(F.collect_set("product").alias("products"))
    counted = stored(
        held.select("products", F.explode("products").alias("product"))
        .select("product", F.explode("products").alias("companion"))
        .where("product <= companion")
        .groupBy("product", "companion")
        .agg(F.count(F.lit(1)).alias("baskets_together")),
        "product-pairs",
    )
    customers = stored(
        sold.select(F.regexp_replace("CustomerID", r"\.0\z", "").alias("customer_id"), "product")
        .where("customer_id <> ''")
        .groupBy("customer_id")
        .agg(F.collect_set("product").alias("products")),
        "customers",
    )
    n_pairs = 2 * counted.count()
    parts = 1 if n_pairs <= BROADCAST_PAIRS else 1 + n_pairs // PAIRS_PER_TASK
    groups = 1 + (customers.agg(F.sum(F.size("products"))).first()[0] or 0) // OWNED_PER_TASK
    both_ways = F.array_distinct(F.array(F.struct("product", "companion"), F.struct(F.col("companion").alias("product"), F.col("product").alias("companion"))))
    pairs = counted.select("baskets_together", F.inline(both_ways))
    # Each group of customers meets each part of the pairs in one task.
    grouped = customers.select("*", _each_below(parts).alias("part")).withColumn("task", F.pmod(F.xxhash64("customer_id"), F.lit(groups)) * parts + F.col("part"))
    parted = pairs.select("*", _each_below(groups).alias("group")).withColumn("task", F.col("group") * parts + F.pmod(F.xxhash64("companion"), F.lit(parts)))
    best = (
        grouped.drop("part").groupBy("task")
        .cogroup(parted.drop("group").groupBy("task"))
        .applyInPandas(_best_fits(top, damping), "customer_id string, product bigint, affinity double")
    )
    by_rank = Window.partitionBy("customer_id").orderBy(F.desc("affinity"), "product")
    ranked = best.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
    return ranked.join(catalogue, "product").select("customer_id", "rank", "StockCode", "affinity")
