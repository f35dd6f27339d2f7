"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tallyspark.operators.reference_sql import reference_sql
from tallyspark.plans import jobs

from helpers import data_folder, duck_for
from helpers import as_multiset, normalise

QUERIES = [
    "clean_sales", "cleaning_audit", "removed_lines_audit", "rule_overlap", "description_conflicts",
    "canonical_descriptions", "description_changes", "profile_overview", "profile_raw", "missing_values_profile",
    "top_nonconforming_codes", "top_countries", "return_encoding_check", "duplicate_line_groups",
    "cross_extract_duplicates", "late_arriving_lines", "inconsistent_invoices", "unmapped_countries",
    "baseline_metrics", "account_periods", "declining_accounts", "product_stats", "product_opportunity",
    "monthly_trend", "return_risk", "branch_summary", "decline_concentration", "decline_pattern",
    "declining_and_returning", "price_distribution", "small_branches", "book_return_rate", "branch_share",
    "multi_branch_customers", "return_rate_vs_decline", "branch_period_change", "monthly_trend_change",
    "customer_lifetime_summary", "account_rfm", "cohort_retention", "new_and_returning_accounts",
    "customer_monthly_activity", "purchase_intervals", "revenue_concentration", "top_accounts_per_branch",
    "declining_products", "product_return_rates", "product_buyer_overlap", "top_products_per_branch",
    "product_monthly_prices", "invoice_totals", "match_cancellations", "load_sales_table",
    "decline_drivers", "sales_change_drivers", "total_market_sales", "account_silences", "account_branch_moves",
    "extract_reconciliation", "month_restatements", "products_bought_together", "return_lag_distribution",
    "moving_annual_totals", "extract_profiles", "return_causes", "settle_returns", "account_price_levels",
    "account_review_lists", "sibling_product_reach",
]

# Reports whose row order is part of their definition.
ORDERED = {
    "declining_accounts", "product_opportunity", "monthly_trend", "return_risk", "branch_summary",
    "top_nonconforming_codes", "top_countries", "revenue_concentration",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = data_folder(data_root, folder)
    got = getattr(jobs, name)(spark, path).collect()
    expected = duck_for(path).execute(reference_sql(name)).fetchall()
    assert as_multiset(got) == as_multiset(expected)
    if name in ORDERED:
        assert [tuple(normalise(v) for v in r) for r in got] == [tuple(normalise(v) for v in r) for r in expected]
