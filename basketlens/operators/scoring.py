"""Scoring purchases with a stored k-means model and the business rules.

A purchase is a (quantity, price) pair. Scoring standardises it with the
stored scaler, assigns the nearest centre of a model (the best one unless a
model is named), and applies the rule tables of ``basketlens.functions.rules``.
The model is a handful of literals, so each scoring job is one projection:
it runs in whole-stage codegen, needs no shuffle, and works the same on a
batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.numeric import parse_decimal, strip_space
from basketlens.functions.rounding import round_money
from basketlens.functions.strict_json import parse_object
from basketlens.sources.model_store import ClusterModel, ModelStore, Scaler

_INF = float("inf")


# ---------------------------------------------------------------- validation

def validate_requests(requests: DataFrame, body: str = "body", with_model: bool = False) -> DataFrame:
    """Parse request bodies into (quantity, price, error); bad requests keep a row.

    The body must be a JSON object whose keys ``quantity`` and ``price`` (exact
    case) hold a JSON number, or a string that is a decimal number once trimmed,
    and the value must be finite. A repeated key counts by its last occurrence;
    other keys are ignored. Otherwise quantity and price are null and ``error``
    says why. No range is checked: zero and negative values are valid.

    ``with_model`` also returns the body's ``model`` (null if it names none).
    """
    others = [c for c in requests.columns if c != body]
    fields = "quantity: string, price: string" + (", model: string" if with_model else "")
    # Parse once, then derive: each stage reads the previous one's columns, so
    # the body is parsed a single time per row.
    parsed = requests.select(
        *others,
        (F.col(body).isNull() | (strip_space(F.col(body)) == "")).alias("_empty"),
        parse_object(F.col(body), fields).alias("_j"),
    )
    if with_model:
        parsed = parsed.withColumn("model", F.col("_j.model"))
        others.append("model")
    numbers = parsed.select(
        *others, "_empty", parse_decimal(F.col("_j.quantity")).alias("_q"), parse_decimal(F.col("_j.price")).alias("_p")
    )
    q_ok = F.col("_q").isNotNull() & (F.abs(F.col("_q")) != F.lit(_INF))
    p_ok = F.col("_p").isNotNull() & (F.abs(F.col("_p")) != F.lit(_INF))
    error = (
        F.when(F.col("_empty"), F.lit("empty request body"))
        .when(~q_ok, F.lit("quantity must be a finite number"))
        .when(~p_ok, F.lit("price must be a finite number"))
    )
    checked = numbers.select(*others, "_q", "_p", error.alias("error"))
    return checked.select(
        *others,
        F.when(F.col("error").isNull(), F.col("_q")).alias("quantity"),
        F.when(F.col("error").isNull(), F.col("_p")).alias("price"),
        "error",
    )


def valid_only(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("error").isNull())


# ---------------------------------------------------------------- model expressions

def standardized(q: Column, p: Column, scaler: Scaler) -> tuple[Column, Column]:
    qs = (q.cast("double") - F.lit(scaler.quantity_mean)) / F.lit(scaler.quantity_scale)
    ps = (p.cast("double") - F.lit(scaler.price_mean)) / F.lit(scaler.price_scale)
    return qs, ps


def nearest_cluster(qs: Column, ps: Column, model: ClusterModel) -> Column:
    """Id of the nearest centre (Euclidean); on a tie the lower id wins."""
    best_c, best_d = None, None
    for cid, (cq, cp) in model.centers:
        dq, dp = qs - F.lit(cq), ps - F.lit(cp)
        d = dq * dq + dp * dp
        if best_c is None:
            best_c, best_d = F.lit(cid), d
        else:
            best_c = F.when(d < best_d, F.lit(cid)).otherwise(best_c)
            best_d = F.least(d, best_d)
    return best_c.cast("int")


def center_of(cluster: Column, model: ClusterModel) -> Column:
    """The stored centre of a cluster, [quantity, price] in standardised units."""
    expr = None
    for cid, (cq, cp) in model.centers:
        arr = F.array(F.lit(float(cq)), F.lit(float(cp)))
        expr = F.when(cluster == cid, arr) if expr is None else expr.when(cluster == cid, arr)
    return expr


def assign(df: DataFrame, store: ModelStore, q: str = "quantity", p: str = "price", model: str = "best") -> DataFrame:
    """Add customer_cluster, model_used and confidence (the model's silhouette)."""
    m = store.get(model)
    qs, ps = standardized(F.col(q), F.col(p), store.scaler)
    return df.withColumns(
        {
            "customer_cluster": nearest_cluster(qs, ps, m),
            "model_used": F.lit(m.name),
            "confidence": F.lit(m.silhouette_score).cast("double"),
        }
    )


def assign_named(validated: DataFrame, store: ModelStore, requested: str = "model") -> DataFrame:
    """Like ``assign``, with the model that each row names; null and 'best' mean the best one.

    Adds the cluster's centre too. A name that the store lacks is an error.
    """
    qs, ps = standardized(F.col("quantity"), F.col("price"), store.scaler)
    name = F.coalesce(F.col(requested), F.lit("best"))
    chosen = F.when(name == "best", F.lit(store.best().name)).when(name.isin(list(store.models)), name)

    def of_model(pick) -> Column:
        return F.coalesce(*[F.when(F.col("model_used") == m.name, pick(m)) for m in store.models.values()])

    named = validated.withColumn("model_used", chosen)
    clustered = named.withColumns(
        {
            "customer_cluster": of_model(lambda m: nearest_cluster(qs, ps, m)),
            "confidence": of_model(lambda m: F.lit(m.silhouette_score).cast("double")),
            "error": F.coalesce("error", F.when(F.col("model_used").isNull(), F.lit("model must be 'best' or the name of a stored model"))),
        }
    )
    return clustered.withColumn("cluster_center", of_model(lambda m: center_of(F.col("customer_cluster"), m)))


# ---------------------------------------------------------------- lifetime-value pieces

def with_clv(df: DataFrame, q: str = "quantity", p: str = "price", cluster: str = "customer_cluster") -> DataFrame:
    """Add the lifetime-value columns (struct _clv) computed from q, p and the cluster."""
    v = rules.total_value(F.col(q), F.col(p))
    base = rules.clv_base(F.col(cluster))
    staged = df.withColumn("_v", v).withColumn("_base", base)
    adj = rules.clv_adjust(F.col("_v"), F.col("_base.multiplier"), F.col("_base.retention"), F.col("_base.churn_risk"))
    staged = staged.withColumn("_adj", adj)
    met = rules.clv_metrics(
        F.col("_v"), F.col("_adj.multiplier"), F.col("_adj.retention_probability"),
        F.col("_base.purchase_frequency_per_year"),
    )
    return staged.withColumn("_met", met)


def _keep_if_valid(valid: Column, cols: dict) -> list:
    return [F.when(valid, c).alias(name) for name, c in cols.items()]


# ---------------------------------------------------------------- scoring jobs

def recommend_products(validated: DataFrame, store: ModelStore, keys: list[str]) -> DataFrame:
    """Cluster, centre, spend tier, purchase pattern and product list for every request."""
    m = store.best()
    df = assign(validated, store)
    q, p = F.col("quantity"), F.col("price")
    v = rules.total_value(q, p)
    tier = rules.spend_tier(v)
    valid = F.col("error").isNull()
    cols = {
        "customer_cluster": F.col("customer_cluster"),
        "customer_type": tier["customer_type"],
        "purchase_pattern": rules.purchase_pattern(q, p),
        "current_purchase": F.struct(q.alias("quantity"), p.alias("price"), round_money(v).alias("total_value")),
        "recommended_products": tier["recommended_products"],
        "marketing_strategy": tier["marketing_strategy"],
        "recommended_price_range": tier["recommended_price_range"],
        "cluster_center": center_of(F.col("customer_cluster"), m),
        "model_used": F.col("model_used"),
        "confidence": F.col("confidence"),
    }
    return df.select(*keys, *_keep_if_valid(valid, cols), "error")


def customer_segment(validated: DataFrame, store: ModelStore, keys: list[str]) -> DataFrame:
    """Price and volume bands, lifecycle, persona, business metrics and messaging per request."""
    df = assign(validated, store)
    q, p, c = F.col("quantity"), F.col("price"), F.col("customer_cluster")
    v = rules.total_value(q, p)
    valid = F.col("error").isNull()
    cols = {
        "customer_cluster": c,
        "segment_analysis": F.struct(
            rules.price_category(p).alias("price_category"),
            rules.quantity_category(q).alias("quantity_category"),
            rules.price_sensitivity(p).alias("price_sensitivity"),
            rules.purchase_frequency(q).alias("purchase_frequency"),
            rules.lifecycle_stage(v).alias("lifecycle_stage"),
            rules.marketing_persona(q, p, v).alias("marketing_persona"),
        ),
        "business_metrics": F.struct(
            round_money(v).alias("total_value"),
            rules.retention_priority(v).alias("retention_priority"),
            rules.upsell_potential(v).alias("upsell_potential"),
            rules.cross_sell_opportunity(c).alias("cross_sell_opportunity"),
        ),
        "marketing_strategy": F.struct(
            rules.preferred_channels(q, p, v).alias("preferred_channels"),
            rules.message_tone(p).alias("message_tone"),
            rules.promotion_type(p).alias("promotion_type"),
        ),
        "model_used": F.col("model_used"),
        "confidence": F.col("confidence"),
    }
    return df.select(*keys, *_keep_if_valid(valid, cols), "error")


def lifetime_value_columns() -> dict:
    """The lifetime-value output columns over a frame prepared by ``with_clv``."""
    clv = F.col("_met.estimated_clv")
    return {
        "customer_cluster": F.col("customer_cluster"),
        "current_purchase_value": round_money(F.col("_v")),
        "lifetime_value_prediction": F.struct(
            round_money(clv).alias("estimated_clv"),
            round_money(F.col("_met.annual_value")).alias("annual_value_estimate"),
            round_money(F.col("_met.three_year_value")).alias("three_year_value"),
            rules.value_tier(clv).alias("value_tier"),
        ),
        "retention_metrics": F.struct(
            F.col("_adj.retention_probability").alias("retention_probability"),
            F.col("_adj.churn_risk").alias("churn_risk"),
            F.col("_base.purchase_frequency_per_year").alias("purchase_frequency_per_year"),
            F.col("_base.aov_growth_rate").alias("aov_growth_rate"),
        ),
        "business_recommendations": F.struct(
            rules.service_level(clv).alias("service_level"),
            rules.retention_actions(F.col("_adj.churn_risk")).alias("retention_actions"),
            rules.investment_priority(clv).alias("investment_priority"),
            rules.marketing_budget_allocation(clv).alias("marketing_budget_allocation"),
        ),
        "model_used": F.col("model_used"),
        "confidence": F.col("confidence"),
    }


def customer_lifetime_value(validated: DataFrame, store: ModelStore, keys: list[str]) -> DataFrame:
    """Estimated lifetime, annual and three-year value, tier, retention and actions per request."""
    df = with_clv(assign(validated, store))
    valid = F.col("error").isNull()
    return df.select(*keys, *_keep_if_valid(valid, lifetime_value_columns()), "error")


def lifetime_value_by_named_model(validated: DataFrame, store: ModelStore, keys: list[str]) -> DataFrame:
    """Lifetime-value scores by the model that each request names, with the cluster's centre and cross-selling."""
    cluster = F.col("customer_cluster")
    cols = {
        "customer_cluster": cluster,
        "cluster_center": F.col("cluster_center"),
        "cross_sell_opportunity": rules.cross_sell_opportunity(cluster),
        **lifetime_value_columns(),
    }
    return with_clv(assign_named(validated, store)).select(*keys, *_keep_if_valid(F.col("error").isNull(), cols), "error")


def predict_cluster(valid: DataFrame, store: ModelStore, keys: list[str]) -> DataFrame:
    """One row per request and requested model (each stored model, and 'best')."""
    qs, ps = standardized(F.col("quantity"), F.col("price"), store.scaler)
    best = store.best()
    choices = [(name, m) for name, m in store.models.items()] + [("best", best)]
    entries = [
        F.struct(
            F.lit(requested).alias("requested"),
            F.lit(m.name).alias("model"),
            nearest_cluster(qs, ps, m).alias("cluster"),
            F.lit(m.silhouette_score).cast("double").alias("silhouette_score"),
        )
        for requested, m in choices
    ]
    return valid.select(*keys, "quantity", "price", F.inline(F.array(*entries))).select(
        *keys, "requested", "model", "cluster", "quantity", "price", "silhouette_score"
    )
