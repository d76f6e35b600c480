"""Reports over the landed history: spend tiers and cluster scoring of every line.

Lines with a null Quantity or UnitPrice are skipped; repeated lines count each
time and no outlier filter applies. Grouped reports group by a handful of
labels, so partial aggregation on every task leaves one tiny shuffle however
skewed the customers or products are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.rounding import round_money
from basketlens.operators import backtest, companions, returns, scoring
from basketlens.plans.scoring_reports import stored_model
from basketlens.schemas import LANDED
from basketlens.session import fresh_folder
from basketlens.streaming import history
from basketlens.tables import read_table, stream_table

def _q():
    return F.col("Quantity")


def _p():
    return F.col("UnitPrice")


def scorable_lines(landed: DataFrame) -> DataFrame:
    return landed.where(_q().isNotNull() & _p().isNotNull())


def spend_tier_summary_of(landed: DataFrame) -> DataFrame:
    v = rules.total_value(_q(), _p())
    return (
        scorable_lines(landed)
        .select(rules.customer_type(v).alias("customer_type"), rules.purchase_pattern(_q(), _p()).alias("purchase_pattern"), v.alias("v"))
        .groupBy("customer_type", "purchase_pattern")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("v").alias("total_value"))
    )


def spend_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return spend_tier_summary_of(read_table(spark, folder, "landed_batches"))


def score_landed_history(spark: SparkSession, folder: str) -> DataFrame:
    store = stored_model(spark, folder)
    lines = scorable_lines(read_table(spark, folder, "landed_batches").select("Quantity", "UnitPrice"))
    assigned = scoring.assign(lines, store, q="Quantity", p="UnitPrice")
    return assigned.groupBy(F.col("customer_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(rules.total_value(_q(), _p())).alias("total_value"),
        F.avg(_q().cast("double")).alias("mean_quantity"),
        F.avg(_p()).alias("mean_price"),
    )


def score_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    store = stored_model(spark, folder)
    keep = ["InvoiceNo", "StockCode", "CustomerID", "Quantity", "UnitPrice", "processed_time"]
    lines = scorable_lines(read_table(spark, folder, "landed_batches").select(*keep))
    scored = scoring.with_clv(scoring.assign(lines, store, q="Quantity", p="UnitPrice"), q="Quantity", p="UnitPrice")
    v, clv = F.col("_v"), F.col("_met.estimated_clv")
    return scored.select(
        *keep,
        "customer_cluster",
        rules.customer_type(v).alias("customer_type"),
        rules.purchase_pattern(_q(), _p()).alias("purchase_pattern"),
        rules.lifecycle_stage(v).alias("lifecycle_stage"),
        rules.value_tier(clv).alias("value_tier"),
        round_money(clv).alias("estimated_clv"),
        "model_used",
    )


def recommend_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others most often bought on the same invoice."""
    return companions.recommend_companions(read_table(spark, folder, "landed_batches"))


def curate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Take the landed batches into a clean table by invoice day, bad lines into quarantine; the clean table."""
    curated = fresh_folder(spark, "history")
    history.take_in(stream_table(spark, folder, "landed_batches", LANDED), curated)
    return history.read_history(spark, curated)


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The units that each return undoes of each earlier purchase, over the curated history."""
    return returns.match_returns(curate_history(spark, folder))


def recommend_to_customers(spark: SparkSession, folder: str) -> DataFrame:
    """For each known customer, the five products that best fit what they have bought."""
    return companions.recommend_to_customers(read_table(spark, folder, "landed_batches"))


def backtest_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """What the rules predict from first purchases, beside what those customers then spent."""
    return backtest.backtest_lifetime_value(read_table(spark, folder, "landed_batches"), stored_model(spark, folder))


# ---------------------------------------------------------------- reference SQL

RECOMMEND_TO_CUSTOMERS_SQL = r"""WITH sold AS (
  SELECT InvoiceNo, StockCode, regexp_replace(CustomerID, '\.0$', '') AS customer_id
  FROM landed_batches WHERE InvoiceNo <> '' AND StockCode <> '' AND Quantity > 0
), baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM sold),
owned AS (SELECT DISTINCT customer_id, StockCode FROM sold WHERE customer_id <> ''),
holders AS (SELECT StockCode, count(*) AS n FROM baskets GROUP BY 1), pairs AS (
  SELECT a.StockCode AS own, b.StockCode, count(*) AS together
  FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2
), fits AS (
  SELECT o.customer_id, p.StockCode, sum(together) AS fit FROM owned o JOIN pairs p ON p.own = o.StockCode GROUP BY 1, 2
), scored AS (
  SELECT customer_id, StockCode, CAST(fit AS DOUBLE) / (n + 10) AS affinity
  FROM fits JOIN holders USING (StockCode) WHERE (customer_id, StockCode) NOT IN (SELECT (customer_id, StockCode) FROM owned)
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, StockCode) AS INTEGER) AS rank, StockCode, affinity
FROM scored QUALIFY rank <= 5"""

RECOMMEND_COMPANIONS_SQL = """WITH baskets AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM landed_batches WHERE InvoiceNo <> '' AND StockCode <> '' AND Quantity > 0
), holders AS (SELECT StockCode, count(*) AS n FROM baskets GROUP BY 1), pairs AS (
  SELECT a.StockCode, b.StockCode AS companion, count(*) AS baskets_together
  FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY baskets_together DESC, companion) AS INTEGER) AS rank FROM pairs
)
SELECT StockCode, rank, companion, baskets_together, baskets_together / n AS share FROM ranked JOIN holders USING (StockCode) WHERE rank <= 5"""

CURATE_HISTORY_SQL = r"""SELECT InvoiceNo, StockCode, Description, Quantity,
  CAST(InvoiceDate || '+00' AS TIMESTAMPTZ) AS invoice_time, UnitPrice, regexp_replace(CustomerID, '\.0$', '') AS CustomerID, Country,
  min(processed_time) AS first_processed, count(*) AS copies
FROM landed_batches
WHERE InvoiceNo <> '' AND StockCode <> '' AND Quantity IS NOT NULL AND CAST(UnitPrice AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')
  AND regexp_full_match(InvoiceDate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(InvoiceDate AS TIMESTAMP) IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""

SPEND_TIER_SUMMARY_SQL = """
SELECT customer_type, purchase_pattern, count(*) AS purchases, sum(v) AS total_value FROM (
  SELECT CAST(Quantity AS DOUBLE) * UnitPrice AS v,
         CASE WHEN CAST(Quantity AS DOUBLE) * UnitPrice >= 1000 THEN 'VIP Customer'
              WHEN CAST(Quantity AS DOUBLE) * UnitPrice >= 200 THEN 'Premium Shopper'
              WHEN CAST(Quantity AS DOUBLE) * UnitPrice >= 50 THEN 'Regular Shopper' ELSE 'Budget Shopper' END AS customer_type,
         CASE WHEN Quantity > 20 AND UnitPrice < 10 THEN 'Bulk Buying Pattern'
              WHEN Quantity < 5 AND UnitPrice > 50 THEN 'Premium Quality Pattern'
              WHEN Quantity > 10 AND UnitPrice > 50 THEN 'High-Value Bulk Pattern' ELSE 'Standard Purchase Pattern' END
           AS purchase_pattern
  FROM landed_batches WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL
) GROUP BY ALL"""

_LINE_CLUSTERS_SQL = r"""
best AS (
  SELECT model FROM model_registry WHERE silhouette_score IS NOT NULL
  ORDER BY silhouette_score DESC, TRY_CAST(regexp_extract(model, '^model_([0-9]+)$', 1) AS BIGINT) NULLS LAST, model
  LIMIT 1
), sc AS (
  SELECT max(mean) FILTER (WHERE feature = 'quantity') AS qm, max(scale) FILTER (WHERE feature = 'quantity') AS qsd,
         max(mean) FILTER (WHERE feature = 'price') AS pm, max(scale) FILTER (WHERE feature = 'price') AS psd
  FROM model_scaler
), cen AS (
  SELECT DISTINCT cluster, center[1] AS cq, center[2] AS cp FROM model_centers WHERE model = (SELECT model FROM best)
), lines AS (
  SELECT row_number() OVER () AS rid, * FROM landed_batches WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL
), assigned AS (
  SELECT rid, first(cen.cluster ORDER BY
           ((Quantity - qm) / qsd - cq) * ((Quantity - qm) / qsd - cq)
           + ((UnitPrice - pm) / psd - cp) * ((UnitPrice - pm) / psd - cp), cen.cluster) AS c
  FROM lines, sc, cen GROUP BY rid
), scored AS (SELECT lines.*, assigned.c FROM lines JOIN assigned USING (rid))"""

SCORE_LANDED_HISTORY_SQL = f"""WITH {_LINE_CLUSTERS_SQL}
SELECT CAST(c AS INTEGER) AS cluster, count(*) AS lines, sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS total_value,
       avg(CAST(Quantity AS DOUBLE)) AS mean_quantity, avg(UnitPrice) AS mean_price
FROM scored GROUP BY 1"""

SCORE_LANDED_LINES_SQL = f"""WITH {_LINE_CLUSTERS_SQL}, v AS (
  SELECT scored.*, CAST(Quantity AS DOUBLE) * UnitPrice AS v,
    CASE c WHEN 0 THEN 4.5e0 WHEN 1 THEN 2.8e0 ELSE 3.2e0 END AS m0,
    CASE c WHEN 0 THEN 0.85e0 WHEN 1 THEN 0.70e0 ELSE 0.60e0 END AS r0
  FROM scored
), clv AS (
  SELECT v.*,
    (v * CASE WHEN v > 1000 THEN m0 * 1.5e0 WHEN v > 500 THEN m0 * 1.3e0 WHEN v < 25 THEN m0 * 0.7e0 ELSE m0 END)
      * CASE WHEN v > 1000 THEN least(0.95e0, r0 + 0.1e0) WHEN v > 500 THEN least(0.90e0, r0 + 0.05e0)
             WHEN v < 25 THEN greatest(0.4e0, r0 - 0.1e0) ELSE r0 END AS x
  FROM v
), cents AS (
  SELECT clv.*, x * 100e0 AS y, ((x * 134217729e0 - (x * 134217729e0 - x)) * 100e0 - x * 100e0)
    + (x - (x * 134217729e0 - (x * 134217729e0 - x))) * 100e0 AS e
  FROM clv
)
SELECT InvoiceNo, StockCode, CustomerID, Quantity, UnitPrice, processed_time, CAST(c AS INTEGER) AS customer_cluster,
  CASE WHEN v >= 1000 THEN 'VIP Customer' WHEN v >= 200 THEN 'Premium Shopper' WHEN v >= 50 THEN 'Regular Shopper'
       ELSE 'Budget Shopper' END AS customer_type,
  CASE WHEN Quantity > 20 AND UnitPrice < 10 THEN 'Bulk Buying Pattern' WHEN Quantity < 5 AND UnitPrice > 50 THEN 'Premium Quality Pattern'
       WHEN Quantity > 10 AND UnitPrice > 50 THEN 'High-Value Bulk Pattern' ELSE 'Standard Purchase Pattern' END AS purchase_pattern,
  CASE WHEN v > 1000 THEN 'VIP/Loyalty' WHEN v > 200 THEN 'Growth' WHEN v > 50 THEN 'Development' ELSE 'Acquisition' END
    AS lifecycle_stage,
  CASE WHEN x > 2000 THEN 'Platinum' WHEN x > 1000 THEN 'Gold' WHEN x > 500 THEN 'Silver' ELSE 'Bronze' END AS value_tier,
  CASE WHEN y - floor(y) = 0.5e0 AND e > 0 THEN floor(y) + 1e0 WHEN y - floor(y) = 0.5e0 AND e < 0 THEN floor(y)
       ELSE round_even(y, 0) END / 100e0 AS estimated_clv,
  (SELECT model FROM best) AS model_used
FROM cents"""

BACKTEST_LIFETIME_VALUE_SQL = r"""WITH best AS (
  SELECT model FROM model_registry WHERE silhouette_score IS NOT NULL
  ORDER BY silhouette_score DESC, TRY_CAST(regexp_extract(model, '^model_([0-9]+)$', 1) AS BIGINT) NULLS LAST, model
  LIMIT 1
), sc AS (
  SELECT max(mean) FILTER (WHERE feature = 'quantity') AS qm, max(scale) FILTER (WHERE feature = 'quantity') AS qsd,
         max(mean) FILTER (WHERE feature = 'price') AS pm, max(scale) FILTER (WHERE feature = 'price') AS psd
  FROM model_scaler
), cen AS (
  SELECT DISTINCT cluster, center[1] AS cq, center[2] AS cp FROM model_centers WHERE model = (SELECT model FROM best)
), lines AS (
  SELECT regexp_replace(CustomerID, '\.0$', '') AS id, CAST(InvoiceDate AS TIMESTAMP) AS t, Quantity AS q, Quantity * UnitPrice AS v
  FROM landed_batches
  WHERE CustomerID <> '' AND Quantity > 0 AND CAST(UnitPrice AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')
    AND regexp_full_match(InvoiceDate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(InvoiceDate AS TIMESTAMP) IS NOT NULL
), dated AS (SELECT *, min(t) OVER (PARTITION BY id) AS first_at, max(t) OVER () AS last_at FROM lines),
customers AS (
  SELECT id, sum(q) FILTER (WHERE t = first_at) AS q, round(sum(v) FILTER (WHERE t = first_at), 2) AS v,
    bool_or(t > first_at AND t <= first_at + INTERVAL 180 DAY) AS returned, sum(v) FILTER (WHERE t <= first_at + INTERVAL 180 DAY) AS spent
  FROM dated WHERE first_at + INTERVAL 180 DAY <= last_at GROUP BY id
), placed AS (
  SELECT id, first(c.cluster ORDER BY ((q - qm) / qsd - cq) ** 2 + ((v / q - pm) / psd - cp) ** 2, c.cluster) AS c
  FROM customers, sc, cen c GROUP BY id
), rated AS (
  SELECT *, CASE c WHEN 0 THEN 0.85e0 WHEN 1 THEN 0.70e0 ELSE 0.60e0 END AS r0, CASE c WHEN 0 THEN 12e0 WHEN 1 THEN 8e0 ELSE 6e0 END AS per_year
  FROM customers JOIN placed USING (id)
)
SELECT CAST(c AS INTEGER) AS customer_cluster, count(*) AS customers, count(*) FILTER (WHERE returned) AS returning,
  avg(CASE WHEN v > 1000 THEN least(0.95e0, r0 + 0.1e0) WHEN v > 500 THEN least(0.90e0, r0 + 0.05e0)
           WHEN v < 25 THEN greatest(0.4e0, r0 - 0.1e0) ELSE r0 END) AS predicted_retention,
  sum(v * per_year * 180 / 365) AS predicted_value, sum(spent) AS actual_value
FROM rated GROUP BY 1"""
