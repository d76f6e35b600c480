"""The lifetime-value rules held against history.

The rules judge a customer by one purchase. Here that is each customer's first
one, and what they predict for the time after it stands beside what the customer
did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.rounding import round_money
from basketlens.functions.totals import exact_total
from basketlens.operators import scoring
from basketlens.operators.customers import customer_purchases
from basketlens.sources.model_store import ModelStore
from basketlens.streaming.history import utc_time

DAY = 86_400


def first_purchases(landed: DataFrame, horizon_days: int) -> DataFrame:
    """Each customer's first purchase and what followed within the horizon, ends included.

    The first purchase is all that a customer bought at their earliest invoice
    date. Customers whose horizon reaches beyond the latest date are left out.
    """
    dated = customer_purchases(landed).withColumn("at", F.unix_seconds(utc_time(F.col("InvoiceDate")))).where(F.col("at").isNotNull())
    latest = dated.agg(F.max("at")).scalar()
    horizon = F.col("first_at") + horizon_days * DAY
    firsts = dated.groupBy("customer_id").agg(F.min("at").alias("first_at")).where(horizon <= latest)
    amount, first = F.col("Quantity") * F.col("UnitPrice"), F.col("at") == F.col("first_at")
    followed = dated.join(firsts, "customer_id").where(F.col("at") <= horizon).groupBy("customer_id")
    return followed.agg(
        F.sum(F.when(first, F.col("Quantity"))).alias("quantity"),
        round_money(exact_total(amount, first)).alias("value"),
        F.max(~first).alias("returned"),
        exact_total(amount).alias("spent"),
    ).withColumn("price", F.col("value") / F.col("quantity"))


def backtest_lifetime_value(landed: DataFrame, store: ModelStore, horizon_days: int = 180) -> DataFrame:
    """Predicted and actual retention and value of the customers of each cluster."""
    placed = scoring.assign(first_purchases(landed, horizon_days), store)
    v = F.col("value")
    based = placed.withColumn("base", rules.clv_base(F.col("customer_cluster")))
    adjusted = based.withColumn("adjusted", rules.clv_adjust(v, F.col("base.multiplier"), F.col("base.retention"), F.col("base.churn_risk")))
    retention = F.col("adjusted.retention_probability")
    annual = rules.clv_metrics(v, F.col("adjusted.multiplier"), retention, F.col("base.purchase_frequency_per_year"))["annual_value"]
    return adjusted.groupBy("customer_cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("returned").alias("returning"),
        F.avg(retention).alias("predicted_retention"),
        F.sum(annual * horizon_days / 365).alias("predicted_value"),
        F.sum("spent").alias("actual_value"),
    )
