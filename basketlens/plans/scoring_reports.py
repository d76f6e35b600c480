"""Scoring jobs over the request log and the stored model.

The request log holds raw bodies; every job validates them first and keeps
one row per request (per valid request for the single-rule reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.rounding import round_money
from basketlens.operators import scoring
from basketlens.sources.model_store import ModelStore, load_store
from basketlens.tables import read_table

KEYS = ["request_id"]


def stored_model(spark: SparkSession, folder: str) -> ModelStore:
    return load_store(
        read_table(spark, folder, "model_scaler"),
        read_table(spark, folder, "model_centers"),
        read_table(spark, folder, "model_registry"),
    )


def validated_requests(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.validate_requests(read_table(spark, folder, "scoring_requests").select("request_id", "body"))


def _valid(spark, folder) -> DataFrame:
    return scoring.valid_only(validated_requests(spark, folder))


def _scored(spark, folder) -> DataFrame:
    """Valid requests with their cluster under the best model and the lifetime-value columns."""
    return scoring.with_clv(scoring.assign(_valid(spark, folder), stored_model(spark, folder)))


def _q():
    return F.col("quantity")


def _p():
    return F.col("price")


def _v():
    return rules.total_value(_q(), _p())


def validate_items(spark: SparkSession, folder: str) -> DataFrame:
    return validated_requests(spark, folder).select("request_id", "quantity", "price", "error")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    store = stored_model(spark, folder)
    qs, ps = scoring.standardized(_q(), _p(), store.scaler)
    return _valid(spark, folder).select("request_id", qs.alias("quantity_scaled"), ps.alias("price_scaled"))


def total_value(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select("request_id", _v().alias("total_value"))


def round_money_report(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select("request_id", _v().alias("x"), round_money(_v()).alias("rounded"))


def spend_tier(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select("request_id", rules.spend_tier(_v()).alias("t")).select(
        "request_id", "t.customer_type", "t.recommended_price_range", "t.marketing_strategy", "t.recommended_products"
    )


def purchase_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select("request_id", rules.purchase_pattern(_q(), _p()).alias("purchase_pattern"))


def price_band(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select(
        "request_id", rules.price_category(_p()).alias("price_category"), rules.price_sensitivity(_p()).alias("price_sensitivity")
    )


def volume_band(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select(
        "request_id", rules.quantity_category(_q()).alias("quantity_category"),
        rules.purchase_frequency(_q()).alias("purchase_frequency"),
    )


def lifecycle_stage(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select(
        "request_id", rules.lifecycle_stage(_v()).alias("lifecycle_stage"), rules.retention_priority(_v()).alias("retention_priority")
    )


def marketing_persona(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select(
        "request_id", rules.marketing_persona(_q(), _p(), _v()).alias("marketing_persona"),
        rules.preferred_channels(_q(), _p(), _v()).alias("preferred_channels"),
    )


def message_strategy(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select(
        "request_id", rules.message_tone(_p()).alias("message_tone"), rules.promotion_type(_p()).alias("promotion_type")
    )


def assign_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.assign(_valid(spark, folder), stored_model(spark, folder)).select(
        "request_id", "model_used", "customer_cluster"
    )


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    store = stored_model(spark, folder)
    return scoring.assign(_valid(spark, folder), store).select(
        "request_id", "customer_cluster", scoring.center_of(F.col("customer_cluster"), store.best()).alias("cluster_center")
    )


def sales_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    c = F.col("customer_cluster")
    return scoring.assign(_valid(spark, folder), stored_model(spark, folder)).select(
        "request_id", c, rules.upsell_potential(_v()).alias("upsell_potential"),
        rules.cross_sell_opportunity(c).alias("cross_sell_opportunity"),
    )


def clv_base(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "request_id", "customer_cluster",
        F.col("_base.multiplier").alias("multiplier"), F.col("_base.retention").alias("retention"),
        F.col("_base.purchase_frequency_per_year").alias("purchase_frequency_per_year"),
        F.col("_base.aov_growth_rate").alias("aov_growth_rate"), F.col("_base.churn_risk").alias("churn_risk"),
    )


def clv_adjust(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "request_id", F.col("_adj.multiplier").alias("multiplier"),
        F.col("_adj.retention_probability").alias("retention_probability"), F.col("_adj.churn_risk").alias("churn_risk"),
    )


def clv_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "request_id", F.col("_met.estimated_clv").alias("estimated_clv"),
        F.col("_met.annual_value").alias("annual_value"), F.col("_met.three_year_value").alias("three_year_value"),
    )


def value_tier(spark: SparkSession, folder: str) -> DataFrame:
    clv = F.col("_met.estimated_clv")
    return _scored(spark, folder).select(
        "request_id", rules.value_tier(clv).alias("value_tier"), rules.service_level(clv).alias("service_level")
    )


def retention_actions(spark: SparkSession, folder: str) -> DataFrame:
    churn = F.col("_adj.churn_risk")
    return _scored(spark, folder).select(
        "request_id", churn.alias("churn_risk"), rules.retention_actions(churn).alias("retention_actions")
    )


def investment_plan(spark: SparkSession, folder: str) -> DataFrame:
    clv = F.col("_met.estimated_clv")
    return _scored(spark, folder).select(
        "request_id", rules.investment_priority(clv).alias("investment_priority"),
        rules.marketing_budget_allocation(clv).alias("marketing_budget_allocation"),
    )


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.recommend_products(validated_requests(spark, folder), stored_model(spark, folder), KEYS)


def customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.customer_segment(validated_requests(spark, folder), stored_model(spark, folder), KEYS)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.customer_lifetime_value(validated_requests(spark, folder), stored_model(spark, folder), KEYS)


def score_requests_by_named_model(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime-value scores of the requests that may name the model to use."""
    requests = read_table(spark, folder, "named_requests").select("request_id", "body")
    validated = scoring.validate_requests(requests, with_model=True)
    return scoring.lifetime_value_by_named_model(validated, stored_model(spark, folder), KEYS)


def predict_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.predict_cluster(_valid(spark, folder), stored_model(spark, folder), KEYS)


def clv_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and lifetime value per value tier (partial aggregation before one small shuffle)."""
    clv = F.col("_met.estimated_clv")
    return (
        _scored(spark, folder)
        .select(rules.value_tier(clv).alias("value_tier"), clv.alias("clv"))
        .groupBy("value_tier")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("clv").alias("total_clv"),
            F.min("clv").alias("min_clv"),
            F.max("clv").alias("max_clv"),
        )
    )


def _registry_with_number(registry: DataFrame) -> DataFrame:
    num = F.regexp_extract("model", r"^model_(\d+)$", 1)
    return registry.withColumn("_num", F.when(num != "", num.cast("long")))


def _best(registry: DataFrame) -> DataFrame:
    """One row with the highest scored model as ``best``, null if no model has a score."""
    return (
        _registry_with_number(registry)
        .where(F.col("silhouette_score").isNotNull())
        .agg(
            F.max_by(
                F.struct("model", "silhouette_score"),
                F.struct(F.col("silhouette_score"), -F.coalesce(F.col("_num"), F.lit(2**62)), F.col("model")),
            ).alias("best")
        )
    )


def best_model_of(registry: DataFrame) -> DataFrame:
    """One row: the model with the highest silhouette score, lowest model number on a tie.

    Models without a score are ignored; the job fails when no model has one.
    """
    return _best(registry).select(
        F.when(F.col("best").isNull(), F.raise_error(F.lit("no stored model has a silhouette score")))
        .otherwise(F.col("best.model")).alias("model"),
        F.col("best.silhouette_score").alias("silhouette_score"),
    )


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return best_model_of(read_table(spark, folder, "model_registry"))


def models_info_of(registry: DataFrame) -> DataFrame:
    best = _best(registry).select("best.model").scalar()
    return registry.select(
        "model", "data_size", "silhouette_score", "training_time",
        F.coalesce(F.col("model") == best, F.lit(False)).alias("is_best"),
    )


def models_info(spark: SparkSession, folder: str) -> DataFrame:
    return models_info_of(read_table(spark, folder, "model_registry"))


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and check the stored model; one row per (model, cluster) with the scaler repeated."""
    store = stored_model(spark, folder)
    s = store.scaler
    centers = read_table(spark, folder, "model_centers").select("model", "cluster", "center").distinct()
    registry = read_table(spark, folder, "model_registry").select("model", "data_size", "silhouette_score")
    return registry.join(centers, "model").select(
        "model", "cluster", "center", "data_size", "silhouette_score",
        F.lit(s.quantity_mean).alias("quantity_mean"), F.lit(s.quantity_scale).alias("quantity_scale"),
        F.lit(s.price_mean).alias("price_mean"), F.lit(s.price_scale).alias("price_scale"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (one view per table) that state what
# the reports above return; the tests compare each report with its statement.

# Requests parsed and checked: last occurrence of a key wins, a quoted value is
# trimmed, values must be finite decimal numbers.
VALIDATED_REQUESTS_SQL = r"""
raw AS (
  SELECT request_id,
         regexp_extract(body, '(?s)^.*"quantity"\s*:\s*("[^"]*"|[^,}\s]+)', 1) AS qt,
         regexp_extract(body, '(?s)^.*"price"\s*:\s*("[^"]*"|[^,}\s]+)', 1) AS pt,
         coalesce(try(json_type(body)) = 'OBJECT', false) AS is_object,
         body IS NULL OR regexp_replace(body, '^\s+|\s+$', '', 'g') = '' AS empty
  FROM scoring_requests
), txt AS (
  SELECT request_id, is_object, empty,
         regexp_replace(CASE WHEN qt LIKE '"%' THEN substr(qt, 2, length(qt) - 2) ELSE qt END, '^\s+|\s+$', '', 'g') AS qs,
         regexp_replace(CASE WHEN pt LIKE '"%' THEN substr(pt, 2, length(pt) - 2) ELSE pt END, '^\s+|\s+$', '', 'g') AS ps
  FROM raw
), num AS (
  SELECT request_id, empty,
         CASE WHEN is_object AND regexp_full_match(qs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(qs AS DOUBLE) END AS q,
         CASE WHEN is_object AND regexp_full_match(ps, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(ps AS DOUBLE) END AS p
  FROM txt
), validated AS (
  SELECT request_id,
         CASE WHEN coalesce(isfinite(q) AND isfinite(p), false) THEN q END AS quantity,
         CASE WHEN coalesce(isfinite(q) AND isfinite(p), false) THEN p END AS price,
         NOT coalesce(isfinite(q) AND isfinite(p), false) AS invalid,
         CASE WHEN empty THEN 'empty request body'
              WHEN NOT coalesce(isfinite(q), false) THEN 'quantity must be a finite number'
              WHEN NOT coalesce(isfinite(p), false) THEN 'price must be a finite number' END AS error
  FROM num
), valid AS (
  SELECT request_id, quantity AS q, price AS p, quantity * price AS v FROM validated WHERE NOT invalid
)"""

# The best stored model, the scaler and the best model's centres.
MODEL_CONTEXT_SQL = r"""
best AS (
  SELECT model, silhouette_score FROM model_registry WHERE silhouette_score IS NOT NULL
  ORDER BY silhouette_score DESC, TRY_CAST(regexp_extract(model, '^model_([0-9]+)$', 1) AS BIGINT) NULLS LAST, model
  LIMIT 1
), sc AS (
  SELECT max(mean) FILTER (WHERE feature = 'quantity') AS qm, max(scale) FILTER (WHERE feature = 'quantity') AS qsd,
         max(mean) FILTER (WHERE feature = 'price') AS pm, max(scale) FILTER (WHERE feature = 'price') AS psd
  FROM model_scaler
), cen AS (
  SELECT DISTINCT cluster, center[1] AS cq, center[2] AS cp FROM model_centers WHERE model = (SELECT model FROM best)
), assigned AS (
  SELECT valid.request_id, first(cen.cluster ORDER BY
           ((q - qm) / qsd - cq) * ((q - qm) / qsd - cq) + ((p - pm) / psd - cp) * ((p - pm) / psd - cp), cen.cluster) AS c
  FROM valid, sc, cen GROUP BY valid.request_id
), scored AS (
  SELECT valid.*, assigned.c FROM valid JOIN assigned USING (request_id)
), base AS (
  SELECT scored.*,
         CASE c WHEN 0 THEN 4.5e0 WHEN 1 THEN 2.8e0 ELSE 3.2e0 END AS m0,
         CASE c WHEN 0 THEN 0.85e0 WHEN 1 THEN 0.70e0 ELSE 0.60e0 END AS r0,
         CASE c WHEN 0 THEN 12 WHEN 1 THEN 8 ELSE 6 END AS f,
         CASE c WHEN 0 THEN 1.15e0 WHEN 1 THEN 1.05e0 ELSE 1.02e0 END AS g,
         CASE c WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' ELSE 'High' END AS churn0
  FROM scored
), adj AS (
  SELECT base.*,
         CASE WHEN v > 1000 THEN m0 * 1.5e0 WHEN v > 500 THEN m0 * 1.3e0 WHEN v < 25 THEN m0 * 0.7e0 ELSE m0 END AS m,
         CASE WHEN v > 1000 THEN least(0.95e0, r0 + 0.1e0) WHEN v > 500 THEN least(0.90e0, r0 + 0.05e0)
              WHEN v < 25 THEN greatest(0.4e0, r0 - 0.1e0) ELSE r0 END AS r,
         CASE WHEN v > 1000 THEN 'Very Low' WHEN v > 500 AND churn0 = 'High' THEN 'Medium' WHEN v > 500 THEN churn0
              WHEN v < 25 THEN 'High' ELSE churn0 END AS churn
  FROM base
), met AS (
  SELECT adj.*, (v * m) * r AS clv, v * f AS annual, ((v * f) * 3e0) * (r * r) AS three_year FROM adj
)"""

VALIDATE_ITEMS_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT request_id, quantity, price, error FROM validated"""

TOTAL_VALUE_SQL = f"WITH {VALIDATED_REQUESTS_SQL} SELECT request_id, v AS total_value FROM valid"

# Half-even rounding to cents on the exact binary value (see functions.rounding).
ROUND_MONEY_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, parts AS (
  SELECT request_id, v AS x, v * 100e0 AS y, v * 134217729e0 AS t FROM valid
), err AS (
  SELECT request_id, x, y, floor(y) AS fl, ((t - (t - x)) * 100e0 - y) + (x - (t - (t - x))) * 100e0 AS e FROM parts
)
SELECT request_id, x,
       CASE WHEN y - fl = 0.5e0 AND e > 0 THEN fl + 1e0 WHEN y - fl = 0.5e0 AND e < 0 THEN fl
            ELSE round_even(y, 0) END / 100e0 AS rounded
FROM err"""

PURCHASE_PATTERN_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT request_id, CASE WHEN q > 20 AND p < 10 THEN 'Bulk Buying Pattern' WHEN q < 5 AND p > 50 THEN 'Premium Quality Pattern'
  WHEN q > 10 AND p > 50 THEN 'High-Value Bulk Pattern' ELSE 'Standard Purchase Pattern' END AS purchase_pattern FROM valid"""

PRICE_BAND_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT request_id, CASE WHEN p > 100 THEN 'Premium' WHEN p > 25 THEN 'Mid-range' ELSE 'Budget' END AS price_category,
  CASE WHEN p > 100 THEN 'Low' WHEN p > 25 THEN 'Medium' ELSE 'High' END AS price_sensitivity FROM valid"""

VOLUME_BAND_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT request_id, CASE WHEN q > 20 THEN 'High Volume' WHEN q > 5 THEN 'Medium Volume' ELSE 'Low Volume' END AS quantity_category,
  CASE WHEN q > 20 THEN 'Bulk Buyer' WHEN q > 5 THEN 'Regular Buyer' ELSE 'Selective Buyer' END AS purchase_frequency FROM valid"""

LIFECYCLE_STAGE_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT request_id, CASE WHEN v > 1000 THEN 'VIP/Loyalty' WHEN v > 200 THEN 'Growth' WHEN v > 50 THEN 'Development'
  ELSE 'Acquisition' END AS lifecycle_stage,
  CASE WHEN v > 1000 THEN 'High' WHEN v > 50 THEN 'Medium' ELSE 'Low' END AS retention_priority FROM valid"""

MESSAGE_STRATEGY_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT request_id, CASE WHEN p > 100 THEN 'Exclusive' ELSE 'Value-focused' END AS message_tone,
  CASE WHEN p > 100 THEN 'Quality-based' ELSE 'Discount-based' END AS promotion_type FROM valid"""

STANDARDIZE_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL.split('), cen AS')[0].strip()})
SELECT request_id, (q - qm) / qsd AS quantity_scaled, (p - pm) / psd AS price_scaled FROM valid, sc"""

ASSIGN_CLUSTER_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, (SELECT model FROM best) AS model_used, CAST(c AS INTEGER) AS customer_cluster FROM scored"""

SALES_OPPORTUNITY_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, CAST(c AS INTEGER) AS customer_cluster,
  CASE WHEN v > 200 THEN 'High' WHEN v > 50 THEN 'Medium' ELSE 'Low' END AS upsell_potential,
  CASE WHEN c IN (0, 1) THEN 'Strong' ELSE 'Moderate' END AS cross_sell_opportunity FROM scored"""

CLV_BASE_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, CAST(c AS INTEGER) AS customer_cluster, m0 AS multiplier, r0 AS retention,
  CAST(f AS INTEGER) AS purchase_frequency_per_year, g AS aov_growth_rate, churn0 AS churn_risk FROM base"""

CLV_ADJUST_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, m AS multiplier, r AS retention_probability, churn AS churn_risk FROM adj"""

CLV_METRICS_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, clv AS estimated_clv, annual AS annual_value, three_year AS three_year_value FROM met"""

VALUE_TIER_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, CASE WHEN clv > 2000 THEN 'Platinum' WHEN clv > 1000 THEN 'Gold' WHEN clv > 500 THEN 'Silver' ELSE 'Bronze' END AS value_tier,
  CASE WHEN clv > 2000 THEN 'White Glove' WHEN clv > 1000 THEN 'Premium' WHEN clv > 500 THEN 'Enhanced' ELSE 'Standard' END AS service_level
FROM met"""

INVESTMENT_PLAN_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, CASE WHEN clv > 1000 THEN 'High' WHEN clv > 500 THEN 'Medium' ELSE 'Low' END AS investment_priority,
  CAST(least(15, greatest(2, CAST(trunc(clv / 100e0) AS BIGINT))) AS VARCHAR) || '% of CLV' AS marketing_budget_allocation
FROM met"""

CLV_TIER_SUMMARY_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT CASE WHEN clv > 2000 THEN 'Platinum' WHEN clv > 1000 THEN 'Gold' WHEN clv > 500 THEN 'Silver' ELSE 'Bronze' END AS value_tier,
  count(*) AS requests, sum(clv) AS total_clv, min(clv) AS min_clv, max(clv) AS max_clv
FROM met GROUP BY 1"""

BEST_MODEL_SQL = f"WITH {MODEL_CONTEXT_SQL.split('), sc AS')[0].strip()}) SELECT model, silhouette_score FROM best"

MODELS_INFO_SQL = f"""WITH {MODEL_CONTEXT_SQL.split('), sc AS')[0].strip()})
SELECT model, data_size, silhouette_score, training_time, coalesce(model = (SELECT model FROM best), false) AS is_best
FROM model_registry"""

# Spend tier labels by purchase value v (bounds inclusive).
_SPEND_TIER_COLUMNS = """
  CASE WHEN v >= 1000 THEN 'VIP Customer' WHEN v >= 200 THEN 'Premium Shopper' WHEN v >= 50 THEN 'Regular Shopper'
       ELSE 'Budget Shopper' END AS customer_type,
  CASE WHEN v >= 1000 THEN 'Ultra-luxury ($1000+)' WHEN v >= 200 THEN 'Premium ($200-$999)'
       WHEN v >= 50 THEN 'Mid-range ($50-$199)' ELSE 'Budget ($1-$49)' END AS recommended_price_range,
  CASE WHEN v >= 1000 THEN 'White-glove service, exclusive access' WHEN v >= 200 THEN 'Focus on quality and exclusivity'
       WHEN v >= 50 THEN 'Emphasize value and convenience' ELSE 'Highlight discounts and savings' END AS marketing_strategy,
  CASE WHEN v >= 1000 THEN ['Luxury Jewelry & Watches', 'High-end Vehicles & Accessories', 'Exclusive Art & Collectibles',
                            'Premium Real Estate Services', 'Private Banking Services']
       WHEN v >= 200 THEN ['Designer Clothing & Accessories', 'High-end Electronics', 'Luxury Home Decor',
                           'Premium Beauty Products', 'Gourmet Food & Wine']
       WHEN v >= 50 THEN ['Everyday Clothing & Footwear', 'Home & Kitchen Essentials', 'Books & Entertainment',
                          'Health & Personal Care', 'Sporting Goods']
       ELSE ['Basic Clothing & Accessories', 'Generic/Store Brand Products', 'Discount Electronics',
             'Budget Home Items', 'Sale/Clearance Items'] END AS recommended_products"""

SPEND_TIER_SQL = f"WITH {VALIDATED_REQUESTS_SQL} SELECT request_id, {_SPEND_TIER_COLUMNS} FROM valid"

MARKETING_PERSONA_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, persona AS (
  SELECT request_id,
    CASE WHEN p > 100 AND q <= 5 THEN 'Quality Seeker' WHEN p <= 25 AND q > 20 THEN 'Value Hunter'
         WHEN v > 500 THEN 'High Spender' ELSE 'Average Consumer' END AS marketing_persona
  FROM valid
)
SELECT request_id, marketing_persona,
  CASE marketing_persona WHEN 'Quality Seeker' THEN ['Email', 'Direct Mail', 'Personal Consultation']
       WHEN 'Value Hunter' THEN ['SMS', 'App Notifications', 'Social Media']
       WHEN 'High Spender' THEN ['VIP Events', 'Personal Account Manager']
       ELSE ['Email', 'Website', 'Social Media'] END AS preferred_channels
FROM persona"""

RETENTION_ACTIONS_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, churn AS churn_risk,
  CASE churn WHEN 'High' THEN ['Immediate discount offer', 'Personal outreach', 'Loyalty program enrollment',
                               'Product usage optimization']
             WHEN 'Medium' THEN ['Targeted email campaign', 'Cross-sell recommendations', 'Feedback survey', 'Special offers']
             ELSE ['VIP recognition program', 'Early access to new products', 'Referral rewards', 'Exclusive events'] END
    AS retention_actions
FROM adj"""

CLUSTER_CENTERS_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}
SELECT request_id, CAST(c AS INTEGER) AS customer_cluster, [cen.cq, cen.cp] AS cluster_center
FROM scored JOIN cen ON cen.cluster = scored.c"""

# Every registry model plus 'best', each with its own nearest centre.
PREDICT_CLUSTER_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL.split('), cen AS')[0].strip()}),
requested AS (
  SELECT model AS requested, model, silhouette_score FROM model_registry
  UNION ALL SELECT 'best', model, silhouette_score FROM best
), allc AS (SELECT DISTINCT model, cluster, center[1] AS cq, center[2] AS cp FROM model_centers)
SELECT valid.request_id, requested.requested, requested.model,
  CAST(first(allc.cluster ORDER BY ((q - qm) / qsd - cq) * ((q - qm) / qsd - cq) + ((p - pm) / psd - cp) * ((p - pm) / psd - cp),
             allc.cluster) AS INTEGER) AS cluster,
  q AS quantity, p AS price, requested.silhouette_score
FROM valid, sc, requested JOIN allc ON allc.model = requested.model
GROUP BY valid.request_id, requested.requested, requested.model, q, p, requested.silhouette_score"""

MODEL_LOAD_SQL = f"""WITH {MODEL_CONTEXT_SQL.split('), cen AS')[0].strip()})
SELECT r.model, c.cluster, c.center, r.data_size, r.silhouette_score, qm AS quantity_mean, qsd AS quantity_scale,
       pm AS price_mean, psd AS price_scale
FROM model_registry r JOIN (SELECT DISTINCT model, cluster, center FROM model_centers) c ON c.model = r.model, sc"""

# The three scoring responses: one row per request, all columns null but the error for invalid ones.
_RESPONSES_SQL = f"""{VALIDATED_REQUESTS_SQL}, {MODEL_CONTEXT_SQL}, rounded AS (
  SELECT met.*, cen.cq, cen.cp,
    (SELECT model FROM best) AS model_used, (SELECT silhouette_score FROM best) AS confidence,
    CASE WHEN v >= 1000 THEN 'VIP Customer' WHEN v >= 200 THEN 'Premium Shopper' WHEN v >= 50 THEN 'Regular Shopper'
         ELSE 'Budget Shopper' END AS customer_type
  FROM met JOIN cen ON cen.cluster = met.c
)"""

# Half-even cents on the exact binary value, as a DuckDB macro-free expression over a column x.
def _money(x: str) -> str:
    y, t = f"({x} * 100e0)", f"({x} * 134217729e0)"
    h = f"({t} - ({t} - {x}))"
    e = f"(({h} * 100e0 - {y}) + ({x} - {h}) * 100e0)"
    return (f"(CASE WHEN {y} - floor({y}) = 0.5e0 AND {e} > 0 THEN floor({y}) + 1e0 "
            f"WHEN {y} - floor({y}) = 0.5e0 AND {e} < 0 THEN floor({y}) ELSE round_even({y}, 0) END / 100e0)")


CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {_RESPONSES_SQL}
SELECT v0.request_id, CAST(r.c AS INTEGER) AS customer_cluster, {_money('r.v')} AS current_purchase_value,
  CASE WHEN r.request_id IS NOT NULL THEN {{'estimated_clv': {_money('r.clv')}, 'annual_value_estimate': {_money('r.annual')},
    'three_year_value': {_money('r.three_year')},
    'value_tier': CASE WHEN r.clv > 2000 THEN 'Platinum' WHEN r.clv > 1000 THEN 'Gold' WHEN r.clv > 500 THEN 'Silver' ELSE 'Bronze' END}}
  END AS lifetime_value_prediction,
  CASE WHEN r.request_id IS NOT NULL THEN {{'retention_probability': r.r, 'churn_risk': r.churn,
    'purchase_frequency_per_year': CAST(r.f AS INTEGER), 'aov_growth_rate': r.g}} END AS retention_metrics,
  CASE WHEN r.request_id IS NOT NULL THEN {{
    'service_level': CASE WHEN r.clv > 2000 THEN 'White Glove' WHEN r.clv > 1000 THEN 'Premium' WHEN r.clv > 500 THEN 'Enhanced' ELSE 'Standard' END,
    'retention_actions': CASE r.churn WHEN 'High' THEN ['Immediate discount offer', 'Personal outreach', 'Loyalty program enrollment', 'Product usage optimization']
        WHEN 'Medium' THEN ['Targeted email campaign', 'Cross-sell recommendations', 'Feedback survey', 'Special offers']
        ELSE ['VIP recognition program', 'Early access to new products', 'Referral rewards', 'Exclusive events'] END,
    'investment_priority': CASE WHEN r.clv > 1000 THEN 'High' WHEN r.clv > 500 THEN 'Medium' ELSE 'Low' END,
    'marketing_budget_allocation': CAST(least(15, greatest(2, CAST(trunc(r.clv / 100e0) AS BIGINT))) AS VARCHAR) || '% of CLV'}}
  END AS business_recommendations,
  r.model_used, r.confidence, v0.error
FROM validated v0 LEFT JOIN rounded r USING (request_id)"""

RECOMMEND_PRODUCTS_SQL = f"""WITH {_RESPONSES_SQL}, tiers AS (SELECT request_id, {_SPEND_TIER_COLUMNS} FROM valid)
SELECT v0.request_id, CAST(r.c AS INTEGER) AS customer_cluster, t.customer_type,
  CASE WHEN r.request_id IS NULL THEN NULL WHEN r.q > 20 AND r.p < 10 THEN 'Bulk Buying Pattern' WHEN r.q < 5 AND r.p > 50 THEN 'Premium Quality Pattern'
       WHEN r.q > 10 AND r.p > 50 THEN 'High-Value Bulk Pattern' ELSE 'Standard Purchase Pattern' END AS purchase_pattern,
  CASE WHEN r.request_id IS NOT NULL THEN {{'quantity': r.q, 'price': r.p, 'total_value': {_money('r.v')}}} END AS current_purchase,
  t.recommended_products, t.marketing_strategy, t.recommended_price_range,
  CASE WHEN r.request_id IS NOT NULL THEN [r.cq, r.cp] END AS cluster_center,
  r.model_used, r.confidence, v0.error
FROM validated v0 LEFT JOIN rounded r USING (request_id) LEFT JOIN tiers t USING (request_id)"""

CUSTOMER_SEGMENT_SQL = f"""WITH {_RESPONSES_SQL}
SELECT v0.request_id, CAST(r.c AS INTEGER) AS customer_cluster,
  CASE WHEN r.request_id IS NOT NULL THEN {{
    'price_category': CASE WHEN r.p > 100 THEN 'Premium' WHEN r.p > 25 THEN 'Mid-range' ELSE 'Budget' END,
    'quantity_category': CASE WHEN r.q > 20 THEN 'High Volume' WHEN r.q > 5 THEN 'Medium Volume' ELSE 'Low Volume' END,
    'price_sensitivity': CASE WHEN r.p > 100 THEN 'Low' WHEN r.p > 25 THEN 'Medium' ELSE 'High' END,
    'purchase_frequency': CASE WHEN r.q > 20 THEN 'Bulk Buyer' WHEN r.q > 5 THEN 'Regular Buyer' ELSE 'Selective Buyer' END,
    'lifecycle_stage': CASE WHEN r.v > 1000 THEN 'VIP/Loyalty' WHEN r.v > 200 THEN 'Growth' WHEN r.v > 50 THEN 'Development'
                            ELSE 'Acquisition' END,
    'marketing_persona': CASE WHEN r.p > 100 AND r.q <= 5 THEN 'Quality Seeker' WHEN r.p <= 25 AND r.q > 20 THEN 'Value Hunter'
                              WHEN r.v > 500 THEN 'High Spender' ELSE 'Average Consumer' END}} END AS segment_analysis,
  CASE WHEN r.request_id IS NOT NULL THEN {{
    'total_value': {_money('r.v')},
    'retention_priority': CASE WHEN r.v > 1000 THEN 'High' WHEN r.v > 50 THEN 'Medium' ELSE 'Low' END,
    'upsell_potential': CASE WHEN r.v > 200 THEN 'High' WHEN r.v > 50 THEN 'Medium' ELSE 'Low' END,
    'cross_sell_opportunity': CASE WHEN r.c IN (0, 1) THEN 'Strong' ELSE 'Moderate' END}} END AS business_metrics,
  CASE WHEN r.request_id IS NOT NULL THEN {{
    'preferred_channels': CASE WHEN r.p > 100 AND r.q <= 5 THEN ['Email', 'Direct Mail', 'Personal Consultation']
                               WHEN r.p <= 25 AND r.q > 20 THEN ['SMS', 'App Notifications', 'Social Media']
                               WHEN r.v > 500 THEN ['VIP Events', 'Personal Account Manager']
                               ELSE ['Email', 'Website', 'Social Media'] END,
    'message_tone': CASE WHEN r.p > 100 THEN 'Exclusive' ELSE 'Value-focused' END,
    'promotion_type': CASE WHEN r.p > 100 THEN 'Quality-based' ELSE 'Discount-based' END}} END AS marketing_strategy,
  r.model_used, r.confidence, v0.error
FROM validated v0 LEFT JOIN rounded r USING (request_id)"""
