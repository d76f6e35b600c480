"""Money rounding and the rule tables on hand-made purchases."""

import random

from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.rounding import round_money


def test_round_money_matches_exact_binary_rounding(spark):
    # Made-up values: the five documented cases plus random three-decimal amounts.
    fixed = [2.675, 2.665, 0.125, 1.005, 1.115, -2.675, -0.125, 0.0, 1e15, 123456.785]
    rnd = random.Random(7)
    values = fixed + [rnd.randint(-2_000_000, 2_000_000) / 1000 for _ in range(20_000)]
    values += [rnd.uniform(-1e6, 1e6) for _ in range(5_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]
    assert got[:5] == [2.67, 2.67, 0.12, 1.0, 1.11]


# Made-up purchases with their expected labels:
# q, p, customer_type, purchase_pattern, price_category, quantity_category, lifecycle, persona, upsell
LABELS = [
    (5, 10.5, "Regular Shopper", "Standard Purchase Pattern", "Budget", "Low Volume", "Development", "Average Consumer", "Medium"),
    (3, 25, "Regular Shopper", "Standard Purchase Pattern", "Budget", "Low Volume", "Development", "Average Consumer", "Medium"),
    (1, 50, "Regular Shopper", "Standard Purchase Pattern", "Mid-range", "Low Volume", "Acquisition", "Average Consumer", "Low"),
    (20, 10, "Premium Shopper", "Standard Purchase Pattern", "Budget", "Medium Volume", "Development", "Average Consumer", "Medium"),
    (10, 50, "Premium Shopper", "Standard Purchase Pattern", "Mid-range", "Medium Volume", "Growth", "Average Consumer", "High"),
    (10, 100, "VIP Customer", "Standard Purchase Pattern", "Mid-range", "Medium Volume", "Growth", "High Spender", "High"),
    (30, 2, "Regular Shopper", "Bulk Buying Pattern", "Budget", "High Volume", "Development", "Value Hunter", "Medium"),
    (2, 300, "Premium Shopper", "Premium Quality Pattern", "Premium", "Low Volume", "Growth", "Quality Seeker", "High"),
    (20, 100, "VIP Customer", "High-Value Bulk Pattern", "Mid-range", "Medium Volume", "VIP/Loyalty", "High Spender", "High"),
    (-2, 30, "Budget Shopper", "Standard Purchase Pattern", "Mid-range", "Low Volume", "Acquisition", "Average Consumer", "Low"),
]


def test_rule_labels(spark):
    df = spark.createDataFrame([(float(r[0]), float(r[1])) for r in LABELS], "q double, p double")
    q, p = F.col("q"), F.col("p")
    v = rules.total_value(q, p)
    got = df.select(
        rules.customer_type(v), rules.purchase_pattern(q, p), rules.price_category(p), rules.quantity_category(q),
        rules.lifecycle_stage(v), rules.marketing_persona(q, p, v), rules.upsell_potential(v),
    ).collect()
    assert [tuple(r) for r in got] == [r[2:] for r in LABELS]


# Made-up scored purchases: cluster, q, p and the expected retention, churn, clv, annual,
# three-year value (rounded), tier, priority and budget share.
CLV = [
    (0, 5, 10.5, 0.85, "Low", 200.81, 630, 1365.52, "Bronze", "Low", 2),
    (1, 3, 25, 0.7, "Medium", 147, 600, 882, "Bronze", "Low", 2),
    (2, 30, 2, 0.6, "High", 115.2, 360, 388.8, "Bronze", "Low", 2),
    (1, 1, 25, 0.7, "Medium", 49, 200, 294, "Bronze", "Low", 2),
    (0, 1, 10, 0.75, "High", 23.62, 120, 202.5, "Bronze", "Low", 2),
    (1, 10, 50, 0.7, "Medium", 980, 4000, 5880, "Silver", "Medium", 9),
    (0, 10, 50, 0.85, "Low", 1912.5, 6000, 13005, "Gold", "High", 15),
    (2, 10, 100, 0.65, "Medium", 2704, 6000, 7605, "Platinum", "High", 15),
    (0, 20, 100, 0.95, "Very Low", 12825, 24000, 64980, "Platinum", "High", 15),
    (1, 20, 100, 0.7999999999999999, "Very Low", 6720, 16000, 30720, "Platinum", "High", 15),
    (2, -2, 30, 0.5, "High", -67.2, -360, -270, "Bronze", "Low", 2),
]


def test_lifetime_value_rules(spark):
    from basketlens.operators.scoring import lifetime_value_columns, with_clv

    df = spark.createDataFrame(
        [(c, float(q), float(p)) for c, q, p, *_ in CLV], "customer_cluster int, quantity double, price double"
    )
    cols = lifetime_value_columns()
    scored = with_clv(df.withColumn("model_used", F.lit("m")).withColumn("confidence", F.lit(1.0))).select(
        cols["retention_metrics"].alias("rm"), cols["lifetime_value_prediction"].alias("lv"),
        cols["business_recommendations"].alias("br"),
    )
    for row, exp in zip(scored.collect(), CLV):
        _, _, _, r, churn, clv, annual, three, tier, prio, budget = exp
        assert row["rm"]["retention_probability"] == r
        assert row["rm"]["churn_risk"] == churn
        assert (row["lv"]["estimated_clv"], row["lv"]["annual_value_estimate"], row["lv"]["three_year_value"]) == (clv, annual, three)
        assert row["lv"]["value_tier"] == tier
        assert row["br"]["investment_priority"] == prio
        assert row["br"]["marketing_budget_allocation"] == f"{budget}% of CLV"
