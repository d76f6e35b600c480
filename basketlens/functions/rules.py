"""Business rules that label a purchase, as Column expressions.

Every rule is a first-match ``when`` chain over unrounded values, so scoring
a whole table is one projection with no UDF and no shuffle. ``q`` is the
quantity, ``p`` the unit price, ``v = q * p`` the purchase value and ``c``
the assigned cluster. The label tables below hold the exact texts clients
depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


# Spend tiers by purchase value, bounds inclusive, highest first:
# (lower bound, customer type, price range, marketing strategy, recommended products).
SPEND_TIERS = [
    (1000, "VIP Customer", "Ultra-luxury ($1000+)", "White-glove service, exclusive access",
     ["Luxury Jewelry & Watches", "High-end Vehicles & Accessories", "Exclusive Art & Collectibles",
      "Premium Real Estate Services", "Private Banking Services"]),
    (200, "Premium Shopper", "Premium ($200-$999)", "Focus on quality and exclusivity",
     ["Designer Clothing & Accessories", "High-end Electronics", "Luxury Home Decor",
      "Premium Beauty Products", "Gourmet Food & Wine"]),
    (50, "Regular Shopper", "Mid-range ($50-$199)", "Emphasize value and convenience",
     ["Everyday Clothing & Footwear", "Home & Kitchen Essentials", "Books & Entertainment",
      "Health & Personal Care", "Sporting Goods"]),
    (None, "Budget Shopper", "Budget ($1-$49)", "Highlight discounts and savings",
     ["Basic Clothing & Accessories", "Generic/Store Brand Products", "Discount Electronics",
      "Budget Home Items", "Sale/Clearance Items"]),
]

# Purchase patterns, bounds strict, first match wins.
PATTERN_BULK = "Bulk Buying Pattern"
PATTERN_PREMIUM = "Premium Quality Pattern"
PATTERN_HIGH_VALUE_BULK = "High-Value Bulk Pattern"
PATTERN_STANDARD = "Standard Purchase Pattern"

# Price bands by unit price, bounds strict: (lower bound, category, sensitivity).
PRICE_BANDS = [(100, "Premium", "Low"), (25, "Mid-range", "Medium"), (None, "Budget", "High")]

# Volume bands by quantity, bounds strict: (lower bound, category, buying frequency).
VOLUME_BANDS = [(20, "High Volume", "Bulk Buyer"), (5, "Medium Volume", "Regular Buyer"),
                (None, "Low Volume", "Selective Buyer")]

# Lifecycle stages by purchase value, bounds strict: (lower bound, stage, retention priority).
LIFECYCLE_STAGES = [(1000, "VIP/Loyalty", "High"), (200, "Growth", "Medium"),
                    (50, "Development", "Medium"), (None, "Acquisition", "Low")]

# Marketing personas with their preferred channels, in rule order.
PERSONA_QUALITY_SEEKER = ("Quality Seeker", ["Email", "Direct Mail", "Personal Consultation"])
PERSONA_VALUE_HUNTER = ("Value Hunter", ["SMS", "App Notifications", "Social Media"])
PERSONA_HIGH_SPENDER = ("High Spender", ["VIP Events", "Personal Account Manager"])
PERSONA_AVERAGE = ("Average Consumer", ["Email", "Website", "Social Media"])
HIGH_SPENDER_VALUE = 500

# Upsell potential by purchase value, bounds strict.
UPSELL_LEVELS = [(200, "High"), (50, "Medium"), (None, "Low")]
# Clusters with a strong cross-sell opportunity; the rest are moderate.
STRONG_CROSS_SELL_CLUSTERS = [0, 1]

# Lifetime-value parameters per cluster:
# (cluster, multiplier, retention, purchases per year, order-value growth, churn risk);
# the row with cluster None applies to every other cluster.
CLV_BASE = [
    (0, 4.5, 0.85, 12, 1.15, "Low"),
    (1, 2.8, 0.70, 8, 1.05, "Medium"),
    (None, 3.2, 0.60, 6, 1.02, "High"),
]

# Value tiers by estimated lifetime value, bounds strict: (lower bound, tier, service level).
VALUE_TIERS = [(2000, "Platinum", "White Glove"), (1000, "Gold", "Premium"),
               (500, "Silver", "Enhanced"), (None, "Bronze", "Standard")]

# Retention actions per churn risk; Low and Very Low share the last list.
RETENTION_ACTIONS = {
    "High": ["Immediate discount offer", "Personal outreach", "Loyalty program enrollment",
             "Product usage optimization"],
    "Medium": ["Targeted email campaign", "Cross-sell recommendations", "Feedback survey",
               "Special offers"],
    "Low": ["VIP recognition program", "Early access to new products", "Referral rewards",
            "Exclusive events"],
}

# Investment priority by estimated lifetime value, bounds strict.
INVESTMENT_PRIORITY = [(1000, "High"), (500, "Medium"), (None, "Low")]
# Marketing budget share: clv / 100 truncated, clamped to this range, in percent.
BUDGET_MIN_PERCENT, BUDGET_MAX_PERCENT = 2, 15


def _banded(x: Column, bands: list, strict: bool, pick) -> Column:
    """First-match chain over descending lower bounds; the last band has bound None."""
    expr = None
    for band in bands:
        bound, value = band[0], pick(band)
        if bound is None:
            return value if expr is None else expr.otherwise(value)
        cond = x > F.lit(bound) if strict else x >= F.lit(bound)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def total_value(q: Column, p: Column) -> Column:
    """Purchase value, a double product, unrounded."""
    return q.cast("double") * p.cast("double")


def spend_tier(v: Column) -> Column:
    """struct(customer_type, recommended_price_range, marketing_strategy, recommended_products)."""
    return _banded(
        v,
        SPEND_TIERS,
        strict=False,
        pick=lambda t: F.struct(
            F.lit(t[1]).alias("customer_type"),
            F.lit(t[2]).alias("recommended_price_range"),
            F.lit(t[3]).alias("marketing_strategy"),
            _texts(t[4]).alias("recommended_products"),
        ),
    )


def customer_type(v: Column) -> Column:
    return _banded(v, SPEND_TIERS, strict=False, pick=lambda t: F.lit(t[1]))


def purchase_pattern(q: Column, p: Column) -> Column:
    return (
        F.when((q > 20) & (p < 10), F.lit(PATTERN_BULK))
        .when((q < 5) & (p > 50), F.lit(PATTERN_PREMIUM))
        .when((q > 10) & (p > 50), F.lit(PATTERN_HIGH_VALUE_BULK))
        .otherwise(F.lit(PATTERN_STANDARD))
    )


def price_category(p: Column) -> Column:
    return _banded(p, PRICE_BANDS, strict=True, pick=lambda b: F.lit(b[1]))


def price_sensitivity(p: Column) -> Column:
    return _banded(p, PRICE_BANDS, strict=True, pick=lambda b: F.lit(b[2]))


def quantity_category(q: Column) -> Column:
    return _banded(q, VOLUME_BANDS, strict=True, pick=lambda b: F.lit(b[1]))


def purchase_frequency(q: Column) -> Column:
    return _banded(q, VOLUME_BANDS, strict=True, pick=lambda b: F.lit(b[2]))


def lifecycle_stage(v: Column) -> Column:
    return _banded(v, LIFECYCLE_STAGES, strict=True, pick=lambda b: F.lit(b[1]))


def retention_priority(v: Column) -> Column:
    return _banded(v, LIFECYCLE_STAGES, strict=True, pick=lambda b: F.lit(b[2]))


def _persona(q: Column, p: Column, v: Column, pick) -> Column:
    premium_low = (price_category(p) == "Premium") & (quantity_category(q) == "Low Volume")
    budget_high = (price_category(p) == "Budget") & (quantity_category(q) == "High Volume")
    return (
        F.when(premium_low, pick(PERSONA_QUALITY_SEEKER))
        .when(budget_high, pick(PERSONA_VALUE_HUNTER))
        .when(v > F.lit(HIGH_SPENDER_VALUE), pick(PERSONA_HIGH_SPENDER))
        .otherwise(pick(PERSONA_AVERAGE))
    )


def marketing_persona(q: Column, p: Column, v: Column) -> Column:
    return _persona(q, p, v, lambda persona: F.lit(persona[0]))


def preferred_channels(q: Column, p: Column, v: Column) -> Column:
    return _persona(q, p, v, lambda persona: _texts(persona[1]))


def upsell_potential(v: Column) -> Column:
    return _banded(v, UPSELL_LEVELS, strict=True, pick=lambda b: F.lit(b[1]))


def cross_sell_opportunity(c: Column) -> Column:
    return F.when(c.isin(*STRONG_CROSS_SELL_CLUSTERS), F.lit("Strong")).otherwise(F.lit("Moderate"))


def message_tone(p: Column) -> Column:
    return F.when(price_category(p) == "Premium", F.lit("Exclusive")).otherwise(F.lit("Value-focused"))


def promotion_type(p: Column) -> Column:
    return F.when(price_sensitivity(p) == "Low", F.lit("Quality-based")).otherwise(F.lit("Discount-based"))


def clv_base(c: Column) -> Column:
    """struct(multiplier, retention, purchase_frequency_per_year, aov_growth_rate, churn_risk)."""

    def params(row):
        return F.struct(
            F.lit(float(row[1])).alias("multiplier"),
            F.lit(float(row[2])).alias("retention"),
            F.lit(int(row[3])).alias("purchase_frequency_per_year"),
            F.lit(float(row[4])).alias("aov_growth_rate"),
            F.lit(row[5]).alias("churn_risk"),
        )

    expr = None
    for row in CLV_BASE:
        if row[0] is None:
            return expr.otherwise(params(row))
        expr = F.when(c == row[0], params(row)) if expr is None else expr.when(c == row[0], params(row))
    return expr


def clv_adjust(v: Column, multiplier: Column, retention: Column, churn: Column) -> Column:
    """struct(multiplier, retention_probability, churn_risk) adjusted by purchase value."""
    m = (
        F.when(v > 1000, multiplier * F.lit(1.5))
        .when(v > 500, multiplier * F.lit(1.3))
        .when(v < 25, multiplier * F.lit(0.7))
        .otherwise(multiplier)
    )
    r = (
        F.when(v > 1000, F.least(F.lit(0.95), retention + F.lit(0.1)))
        .when(v > 500, F.least(F.lit(0.90), retention + F.lit(0.05)))
        .when(v < 25, F.greatest(F.lit(0.4), retention - F.lit(0.1)))
        .otherwise(retention)
    )
    risk = (
        F.when(v > 1000, F.lit("Very Low"))
        .when((v > 500) & (churn == "High"), F.lit("Medium"))
        .when(v > 500, churn)
        .when(v < 25, F.lit("High"))
        .otherwise(churn)
    )
    return F.struct(m.alias("multiplier"), r.alias("retention_probability"), risk.alias("churn_risk"))


def clv_metrics(v: Column, m: Column, r: Column, f: Column) -> Column:
    """struct(estimated_clv, annual_value, three_year_value), unrounded, in this order of operations."""
    annual = v * f.cast("double")
    return F.struct(
        ((v * m) * r).alias("estimated_clv"),
        annual.alias("annual_value"),
        ((annual * F.lit(3.0)) * (r * r)).alias("three_year_value"),
    )


def value_tier(clv: Column) -> Column:
    return _banded(clv, VALUE_TIERS, strict=True, pick=lambda b: F.lit(b[1]))


def service_level(clv: Column) -> Column:
    return _banded(clv, VALUE_TIERS, strict=True, pick=lambda b: F.lit(b[2]))


def retention_actions(churn: Column) -> Column:
    return (
        F.when(churn == "High", _texts(RETENTION_ACTIONS["High"]))
        .when(churn == "Medium", _texts(RETENTION_ACTIONS["Medium"]))
        .otherwise(_texts(RETENTION_ACTIONS["Low"]))
    )


def investment_priority(clv: Column) -> Column:
    return _banded(clv, INVESTMENT_PRIORITY, strict=True, pick=lambda b: F.lit(b[1]))


def marketing_budget_allocation(clv: Column) -> Column:
    """'<n>% of CLV' with n = clv / 100 truncated toward zero, clamped to 2..15."""
    share = F.least(
        F.lit(BUDGET_MAX_PERCENT),
        F.greatest(F.lit(BUDGET_MIN_PERCENT), _truncate(clv / F.lit(100.0))),
    )
    return F.concat(share.cast("string"), F.lit("% of CLV"))


def _truncate(x: Column) -> Column:
    """Truncate toward zero to a long; values far outside the long range are clamped first."""
    clamped = F.least(F.greatest(x, F.lit(-1e18)), F.lit(1e18))
    return F.when(clamped >= 0, F.floor(clamped)).otherwise(F.ceil(clamped))
