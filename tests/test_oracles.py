"""Each report equals its reference SQL run in DuckDB over the same tables."""

import pytest

from basketlens.plans import ingest_jobs as ij
from basketlens.plans import landed_reports as lr
from basketlens.plans import scoring_reports as sr
from basketlens.plans import training_reports as tr
from tests.support import assert_same_rows

CASES = [
    (sr.validate_items, sr.VALIDATE_ITEMS_SQL, "validate"),
    (sr.standardize, sr.STANDARDIZE_SQL, None),
    (sr.total_value, sr.TOTAL_VALUE_SQL, None),
    (sr.round_money_report, sr.ROUND_MONEY_SQL, None),
    (sr.purchase_pattern, sr.PURCHASE_PATTERN_SQL, None),
    (sr.price_band, sr.PRICE_BAND_SQL, None),
    (sr.volume_band, sr.VOLUME_BAND_SQL, None),
    (sr.lifecycle_stage, sr.LIFECYCLE_STAGE_SQL, None),
    (sr.message_strategy, sr.MESSAGE_STRATEGY_SQL, None),
    (sr.assign_cluster, sr.ASSIGN_CLUSTER_SQL, None),
    (sr.sales_opportunity, sr.SALES_OPPORTUNITY_SQL, None),
    (sr.clv_base, sr.CLV_BASE_SQL, None),
    (sr.clv_adjust, sr.CLV_ADJUST_SQL, None),
    (sr.clv_metrics, sr.CLV_METRICS_SQL, None),
    (sr.value_tier, sr.VALUE_TIER_SQL, None),
    (sr.investment_plan, sr.INVESTMENT_PLAN_SQL, None),
    (sr.clv_tier_summary, sr.CLV_TIER_SUMMARY_SQL, None),
    (sr.best_model, sr.BEST_MODEL_SQL, None),
    (sr.models_info, sr.MODELS_INFO_SQL, None),
    (sr.spend_tier, sr.SPEND_TIER_SQL, None),
    (sr.marketing_persona, sr.MARKETING_PERSONA_SQL, None),
    (sr.retention_actions, sr.RETENTION_ACTIONS_SQL, None),
    (sr.cluster_centers, sr.CLUSTER_CENTERS_SQL, None),
    (sr.predict_cluster, sr.PREDICT_CLUSTER_SQL, None),
    (sr.model_load, sr.MODEL_LOAD_SQL, None),
    (sr.recommend_products, sr.RECOMMEND_PRODUCTS_SQL, None),
    (sr.customer_segment, sr.CUSTOMER_SEGMENT_SQL, None),
    (sr.customer_lifetime_value, sr.CUSTOMER_LIFETIME_VALUE_SQL, None),
]


@pytest.mark.parametrize("report,sql,kind", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, report, sql, kind, which):
    folder = request.getfixturevalue(which)
    df = report(spark, folder)
    assert_same_rows(df, sql, folder)


MORE = [
    (tr.select_features, tr.SELECT_FEATURES_SQL),
    (tr.coerce_numeric, tr.COERCE_NUMERIC_SQL),
    (tr.iqr_bounds, tr.IQR_BOUNDS_SQL),
    (tr.iqr_filter, tr.IQR_FILTER_SQL),
    (tr.outlier_summary, tr.OUTLIER_SUMMARY_SQL),
    (tr.scaler_fit, tr.SCALER_FIT_SQL),
    (tr.prepare_features, tr.PREPARE_FEATURES_SQL),
    (tr.dataset_profile, tr.DATASET_PROFILE_SQL),
    (tr.slice_guard, tr.SLICE_GUARD_SQL),
    (tr.prefix_slices, tr.PREFIX_SLICES_SQL),
    (tr.silhouette_exact, tr.SILHOUETTE_SQL),
    (lr.spend_tier_summary, lr.SPEND_TIER_SUMMARY_SQL),
    (lr.recommend_companions, lr.RECOMMEND_COMPANIONS_SQL),
    (lr.recommend_to_customers, lr.RECOMMEND_TO_CUSTOMERS_SQL),
    (lr.backtest_lifetime_value, lr.BACKTEST_LIFETIME_VALUE_SQL),
    (lr.curate_history, lr.CURATE_HISTORY_SQL),
    (lr.score_landed_history, lr.SCORE_LANDED_HISTORY_SQL),
    (lr.score_landed_lines, lr.SCORE_LANDED_LINES_SQL),
    (ij.drop_incomplete, ij.DROP_INCOMPLETE_SQL),
    (ij.sheet_profile, ij.SHEET_PROFILE_SQL),
    (ij.normalize_transactions, ij.NORMALIZE_TRANSACTIONS_SQL),
    (ij.topic_subscribe, ij.TOPIC_SUBSCRIBE_SQL),
    (ij.decode_json, ij.DECODE_JSON_SQL),
    (ij.stamp_processed_time, ij.STAMP_PROCESSED_TIME_SQL),
    (ij.union_batches, ij.UNION_BATCHES_SQL),
]


@pytest.mark.parametrize("report,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landed_report_matches_sql(spark, request, report, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(report(spark, folder), sql, folder, digits=9)
