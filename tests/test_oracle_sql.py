"""Every job with oracle SQL returns what the SQL states, on the small
scale factor and on the copy with extra NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from ledgerlake.plans import flows, landing, profiling, quality, sales, transactions
from tests.oracle import assert_same, duckdb_result

CASES = [
    (transactions.top_latest_sales, transactions.TOP_LATEST_SALES_SQL),
    (transactions.top_latest_sales_lexical, transactions.TOP_LATEST_SALES_LEXICAL_SQL),
    (transactions.latest_sale_per_receiver, transactions.LATEST_SALE_PER_RECEIVER_SQL),
    (transactions.region_risk_ranking, transactions.REGION_RISK_RANKING_SQL),
    (transactions.region_risk_by_type, transactions.REGION_RISK_BY_TYPE_SQL),
    (transactions.anomaly_mix_by_region, transactions.ANOMALY_MIX_BY_REGION_SQL),
    (transactions.top_receivers_by_sale_volume, transactions.TOP_RECEIVERS_BY_SALE_VOLUME_SQL),
    (transactions.daily_sale_volume, transactions.DAILY_SALE_VOLUME_SQL),
    (transactions.late_arrivals_report, transactions.LATE_ARRIVALS_REPORT_SQL),
    (transactions.address_variants, transactions.ADDRESS_VARIANTS_SQL),
    (transactions.sender_activity_summary, transactions.SENDER_ACTIVITY_SUMMARY_SQL),
    (sales.stores_over_threshold, sales.STORES_OVER_THRESHOLD_SQL),
    (sales.min_pairwise_delta, sales.MIN_PAIRWISE_DELTA_SQL),
    (sales.sellers_rising, sales.SELLERS_RISING_SQL),
    (sales.avg_in_qualifying_stores, sales.AVG_IN_QUALIFYING_STORES_SQL),
    (sales.above_group_average, sales.ABOVE_GROUP_AVERAGE_SQL),
    (sales.sellers_rising_by_product, sales.SELLERS_RISING_BY_PRODUCT_SQL),
    (sales.sellers_above_average_peer, sales.SELLERS_ABOVE_AVERAGE_PEER_SQL),
    (sales.sellers_above_average_own, sales.SELLERS_ABOVE_AVERAGE_OWN_SQL),
    (sales.top_sellers_per_store, sales.TOP_SELLERS_PER_STORE_SQL),
    (sales.seller_cumulative_quantity, sales.SELLER_CUMULATIVE_QUANTITY_SQL),
    (sales.orphan_sales, sales.ORPHAN_SALES_SQL),
    (sales.sales_outside_home_store, sales.SALES_OUTSIDE_HOME_STORE_SQL),
    (sales.monthly_store_product_totals, sales.MONTHLY_STORE_PRODUCT_TOTALS_SQL),
    (sales.seller_product_summary, sales.SELLER_PRODUCT_SUMMARY_SQL),
    (quality.dq_suite_report, quality.DQ_SUITE_REPORT_SQL),
    (quality.dq_suite_extended, quality.DQ_SUITE_EXTENDED_SQL),
    (quality.dq_sales_suite, quality.DQ_SALES_SUITE_SQL),
    (quality.dq_report_by_load_day, quality.DQ_REPORT_BY_LOAD_DAY_SQL),
    (quality.dq_custom_rules, quality.DQ_CUSTOM_RULES_SQL),
    (quality.dq_uniqueness_profile, quality.DQ_UNIQUENESS_PROFILE_SQL),
    (quality.quarantine_failed_rows, quality.QUARANTINE_FAILED_ROWS_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.typed_cast_failures, profiling.TYPED_CAST_FAILURES_SQL),
    (landing.file_arrivals, landing.FILE_ARRIVALS_SQL),
    (landing.landing_reconciliation, landing.LANDING_RECONCILIATION_SQL),
    (landing.file_row_counts, landing.FILE_ROW_COUNTS_SQL),
    (landing.dedupe_transactions, landing.DEDUPE_TRANSACTIONS_SQL),
    (landing.repeated_rows, landing.REPEATED_ROWS_SQL),
    (flows.transaction_history_features, flows.TRANSACTION_HISTORY_FEATURES_SQL),
    (flows.trace_scam_funds, flows.TRACE_SCAM_FUNDS_SQL),
    (flows.sale_total_revisions, flows.SALE_TOTAL_REVISIONS_SQL),
]

# Results whose order is part of the answer.
ORDERED = {"region_risk_ranking", "top_latest_sales", "top_latest_sales_lexical", "top_receivers_by_sale_volume"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_oracle_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    got = job(spark, data_dir)
    want = duckdb_result(data_dir, sql)
    ordered = job.__name__ in ORDERED and job.__name__ != "top_latest_sales"
    assert_same(got, want, ordered=ordered)


PLAN_ONLY = [job for job, _ in CASES if job.__name__ not in {"top_latest_sales", "region_risk_ranking", "quarantine_failed_rows"}]


@pytest.mark.parametrize("job", PLAN_ONLY, ids=[job.__name__ for job in PLAN_ONLY])
def test_plans_stay_in_the_jvm(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
