"""Jobs: each reads a data folder and runs one operator end to end.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  ``data_dir``
is a folder holding the raw tables as Parquet (see ``sources.tables``).  Jobs
build one lazy plan from the raw tables, so Catalyst prunes columns and pushes
filters to the scans.  Jobs that publish files write them under a fresh
folder in the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from tallyspark.operators import (
    accounts,
    approx,
    audit,
    changes,
    customers,
    deliveries,
    insights,
    invoices,
    models,
    products,
    profiling,
    reports,
    rollups,
    sampling,
    settlement,
)
from tallyspark.operators.cleaning import (
    clean_rows,
    clean_transactions,
    cleaning_frame,
    cleaning_frame_from_tagged,
    surviving_lines,
    tagged_lines,
)
from tallyspark.operators.rules import RuleSet, load_rules
from tallyspark.plans import arrivals, refresh
from tallyspark.schema import CLEAN_COLUMNS, SOURCE_COLUMNS, SUM_MONEY_TYPE
from tallyspark.session import checkpoint_root, job_folder
from tallyspark.sources import ingest, sinks
from tallyspark.sources.tables import (
    read_account_moves,
    read_country_branches,
    read_excluded_codes,
    read_extract_manifests,
    read_extracts,
    read_invoice_lines,
)


def rules_for(spark: SparkSession, data_dir: str) -> RuleSet:
    return load_rules(read_excluded_codes(spark, data_dir), read_country_branches(spark, data_dir))


def clean_sales_frame(spark: SparkSession, data_dir: str, standardize: bool = True) -> DataFrame:
    """The clean sales table as a lazy plan over the raw tables."""
    return clean_transactions(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir), standardize)


def _reporting_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales for reports that never read the description (no lookup join)."""
    return clean_sales_frame(spark, data_dir, standardize=False)


# ---- cleaning and its audit ---------------------------------------------------


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean sales table and publish it with its audit.

    The distinct lines are written once, each with the rule that removes it; from these
    the job writes the sales table as Parquet partitioned by month, the same rows as
    compressed CSV and the one-row audit of the run.  Returns the written sales table.
    """
    out = job_folder(spark, "clean_sales")
    rules = rules_for(spark, data_dir)
    tagged = sinks.write_stage(tagged_lines(read_invoice_lines(spark, data_dir), rules), os.path.join(out, "lines"))
    frame = cleaning_frame_from_tagged(tagged, rules, written=True)
    sales = sinks.write_stage(
        clean_rows(frame), os.path.join(out, "sales"), partition_by=["invoice_month"], cluster_by=["customer_id", "invoice_date"]
    )
    sinks.export_csv(sales, os.path.join(out, "sales_csv"), compression="gzip")
    sinks.write_stage(audit.cleaning_audit(frame), os.path.join(out, "audit"))
    return sales.select(*CLEAN_COLUMNS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, data_dir)
    return audit.cleaning_audit(cleaning_frame(raw, rules_for(spark, data_dir)))


def removed_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every removed row with its rule, written as a quarantine table and returned."""
    tagged = tagged_lines(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))
    path = os.path.join(job_folder(spark, "removed_lines"), "quarantine")
    return sinks.write_stage(audit.removed_lines(tagged), path).select(*SOURCE_COLUMNS, "rule")


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rule_overlap(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.description_conflicts(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))


def canonical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.canonical_descriptions(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))


def description_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.description_changes(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))


def linked_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = surviving_lines(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))
    return products.linked_product_codes(kept)


# ---- ingest ----------------------------------------------------------------------


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every extract row under the raw schema with its sheet and export time."""
    stage = job_folder(spark, "ingest")
    return ingest.land_all(read_invoice_lines(spark, data_dir), read_extracts(spark, data_dir), stage)


def incremental_ingest(spark: SparkSession, data_dir: str, extracts_per_run: int = 6) -> DataFrame:
    """Land extracts a few per run until none is pending; return the raw stage.

    Each run lands only extracts not landed before, so the result equals one
    full load however the runs are cut (or stopped and restarted).
    """
    stage = job_folder(spark, "incremental_ingest")
    lines = read_invoice_lines(spark, data_dir)
    extracts = read_extracts(spark, data_dir)
    order = ingest.arrival_order(lines, extracts)
    while ingest.land_increment(lines, extracts, stage, max_extracts=extracts_per_run, order=order):
        pass
    return ingest.read_stage(spark, stage)


def incremental_month_refresh(spark: SparkSession, data_dir: str, extracts_per_run: int = 5) -> DataFrame:
    """Apply extracts a few per run to the published sales table; return it.

    After every run the table equals the clean table of the extracts applied
    so far; each run rewrites only the months its new lines change.
    """
    state = job_folder(spark, "month_refresh")
    lines = read_invoice_lines(spark, data_dir)
    extracts = read_extracts(spark, data_dir)
    rules = rules_for(spark, data_dir)
    order = ingest.arrival_order(lines, extracts)
    while refresh.refresh(lines, extracts, rules, state, max_extracts=extracts_per_run, order=order) is not None:
        pass
    return refresh.published_sales(spark, state)


def extract_profiles(spark: SparkSession, data_dir: str, extracts_per_run: int = 9) -> DataFrame:
    """Profile extracts a few per run, as they would arrive; return all profiles."""
    state = job_folder(spark, "extract_profiles")
    lines, extracts = read_invoice_lines(spark, data_dir), read_extracts(spark, data_dir)
    order = arrivals.known_order(lines, extracts)
    while arrivals.profile_arrivals(lines, extracts, state, extracts_per_run, order):
        pass
    return arrivals.extract_profiles(spark, state)


# ---- raw profiles ---------------------------------------------------------------


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_overview(read_invoice_lines(spark, data_dir))


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_raw(read_invoice_lines(spark, data_dir))


def missing_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values_profile(read_invoice_lines(spark, data_dir))


def top_nonconforming_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_nonconforming_codes(read_invoice_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_countries(read_invoice_lines(spark, data_dir))


def return_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.return_encoding_check(read_invoice_lines(spark, data_dir))


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_line_groups(read_invoice_lines(spark, data_dir))


def cross_extract_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cross_extract_duplicates(read_invoice_lines(spark, data_dir), read_extracts(spark, data_dir))


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arriving_lines(read_invoice_lines(spark, data_dir), read_extracts(spark, data_dir))


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.inconsistent_invoices(read_invoice_lines(spark, data_dir))


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unmapped_countries(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_cardinality_profile(read_invoice_lines(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review sample, written as one CSV file with a header and returned.

    A one-row CSV beside it tells how many rows and distinct customers it holds.
    """
    sample = sampling.review_sample(read_invoice_lines(spark, data_dir))
    folder = os.path.join(job_folder(spark, "review_sample"), "sample_csv")
    stage = sinks.write_stage(sample, folder + "_parquet")
    sinks.export_csv(stage, folder, single_file=True)
    sinks.export_csv(sampling.sample_summary(stage), folder + "_summary", single_file=True)
    return stage


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.extract_reconciliation(
        read_invoice_lines(spark, data_dir), read_extracts(spark, data_dir), read_extract_manifests(spark, data_dir)
    )


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.month_restatements(
        read_invoice_lines(spark, data_dir), read_extracts(spark, data_dir), rules_for(spark, data_dir)
    )


# ---- headline reports -----------------------------------------------------------


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.baseline_metrics(_reporting_sales(spark, data_dir))


def account_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_periods(_reporting_sales(spark, data_dir))


def declining_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.declining_accounts(_reporting_sales(spark, data_dir))


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_stats(clean_sales_frame(spark, data_dir))


def product_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_opportunity(clean_sales_frame(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_reporting_sales(spark, data_dir))


def return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.return_risk(_reporting_sales(spark, data_dir))


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.branch_summary(_reporting_sales(spark, data_dir))


def moving_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every twelve months, merged from one table of monthly invoices."""
    monthly = rollups.monthly_invoices(_reporting_sales(spark, data_dir))
    return rollups.moving_annual_totals(sinks.write_stage(monthly, job_folder(spark, "monthly_invoices")))


# ---- findings -------------------------------------------------------------------


def decline_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.decline_concentration(_reporting_sales(spark, data_dir))


def decline_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.decline_pattern(_reporting_sales(spark, data_dir))


def declining_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.declining_and_returning(_reporting_sales(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.price_distribution(clean_sales_frame(spark, data_dir))


def small_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.small_branches(_reporting_sales(spark, data_dir))


def book_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.book_return_rate(_reporting_sales(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.sales_by_country(_reporting_sales(spark, data_dir), read_country_branches(spark, data_dir))


def branch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.branch_share(_reporting_sales(spark, data_dir))


def multi_branch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.multi_branch_customers(_reporting_sales(spark, data_dir))


def return_rate_vs_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.return_rate_vs_decline(_reporting_sales(spark, data_dir))


def branch_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.branch_period_change(_reporting_sales(spark, data_dir))


def monthly_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_trend_change(_reporting_sales(spark, data_dir))


def decline_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.decline_drivers(clean_sales_frame(spark, data_dir))


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.sales_change_drivers(_reporting_sales(spark, data_dir))


def total_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.total_market_sales(read_invoice_lines(spark, data_dir), rules_for(spark, data_dir))


# ---- accounts ---------------------------------------------------------------------


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_summary(_reporting_sales(spark, data_dir))


def account_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.account_rfm(_reporting_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_reporting_sales(spark, data_dir))


def new_and_returning_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_and_returning_accounts(_reporting_sales(spark, data_dir))


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_monthly_activity(_reporting_sales(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_intervals(_reporting_sales(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.revenue_concentration(_reporting_sales(spark, data_dir))


def top_accounts_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_accounts_per_branch(_reporting_sales(spark, data_dir))


def account_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.account_silences(_reporting_sales(spark, data_dir))


def account_branch_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.account_branch_moves(
        _reporting_sales(spark, data_dir), read_account_moves(spark, data_dir), rules_for(spark, data_dir)
    )


# ---- products and invoices ----------------------------------------------------------


def declining_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.declining_products(clean_sales_frame(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_return_rates(_reporting_sales(spark, data_dir))


def product_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_buyer_overlap(clean_sales_frame(spark, data_dir))


def top_products_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_per_branch(clean_sales_frame(spark, data_dir))


def product_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_monthly_prices(_reporting_sales(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.invoice_totals(_reporting_sales(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.products_bought_together(clean_sales_frame(spark, data_dir))


def _sold_and_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that match returns to sales, cleaned once and written."""
    columns = ("customer_id", "stock_code", "invoice_no", "invoice_date", "quantity", "is_return", "revenue", "branch_group")
    return sinks.write_stage(_reporting_sales(spark, data_dir).select(*columns), job_folder(spark, "cancellations"))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.match_cancellations(_sold_and_returned(spark, data_dir))


def return_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.return_lag_distribution(_sold_and_returned(spark, data_dir))


def return_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("customer_id", "branch_group", "stock_code", "description", "invoice_no", "is_return", "revenue")
    sales = clean_sales_frame(spark, data_dir).select(*columns)
    return products.return_causes(sinks.write_stage(sales, job_folder(spark, "return_causes")))


def settle_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = (
        "customer_id", "stock_code", "invoice_no", "invoice_date", "invoice_month", "quantity", "unit_price", "is_return",
    )
    sales = _reporting_sales(spark, data_dir).select(*columns)
    return settlement.settle_returns(sinks.write_stage(sales, job_folder(spark, "settlement")))


def account_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("customer_id", "stock_code", "invoice_month", "quantity", "unit_price", "revenue", "is_return")
    sales = _reporting_sales(spark, data_dir).select(*columns)
    return accounts.account_price_levels(sinks.write_stage(sales, job_folder(spark, "price_levels")))


def account_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = (
        "customer_id", "branch_group", "stock_code", "description", "invoice_no", "invoice_date", "is_return", "revenue",
    )
    sales = clean_sales_frame(spark, data_dir).select(*columns)
    return accounts.account_review_lists(sinks.write_stage(sales, job_folder(spark, "account_reviews")))


def sibling_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = reports.merchandise_sales(clean_sales_frame(spark, data_dir))
    buyers = sales.select("stock_code", "description", "customer_id").distinct()
    return products.sibling_product_reach(sinks.write_stage(buyers, job_folder(spark, "product_buyers")))


# ---- learned views ----------------------------------------------------------------------


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_risk_scores(_reporting_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_segments(_reporting_sales(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.demand_forecast(clean_sales_frame(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.product_recommendations(clean_sales_frame(spark, data_dir))


# ---- approximate aggregates -----------------------------------------------------------


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(_reporting_sales(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_reporting_sales(spark, data_dir))


def approx_top_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_stock_codes(_reporting_sales(spark, data_dir))


# ---- publishing ---------------------------------------------------------------------------


def _publish(sales: DataFrame, table: str) -> None:
    spark = sales.sparkSession
    root = os.path.join(checkpoint_root(spark), "tallyspark", "tables")
    sinks.publish_table(sinks.write_stage(sales, job_folder(spark, "publish")), table, root)


def load_sales_table(spark: SparkSession, data_dir: str, table: str = "sales", jdbc_url: str | None = None) -> DataFrame:
    """Publish the clean sales rows and reconcile control totals from the published copy.

    By default the rows become catalog table ``table`` (a new version folder,
    then an atomic switch of the table's location).  With ``jdbc_url`` they
    replace a database table instead, using credentials from the environment
    only.  Either way the control totals are computed by re-reading what was
    published.
    """
    sales = clean_sales_frame(spark, data_dir)
    if jdbc_url is not None:
        sinks.publish_jdbc(sales, jdbc_url, table)
    else:
        _publish(sales, table)
    totals = f"SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue FROM {table}"
    return sinks.read_query(spark, totals, jdbc_url).select(
        F.col("lines").cast("bigint").alias("rows"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def reports_from_published_table(spark: SparkSession, data_dir: str, table: str = "sales") -> DataFrame:
    """Publish the clean sales rows and answer the main reports from that table.

    Returns one row per figure: ``report``, ``row_key`` (the values of the
    report's key columns), ``measure`` and ``value``.
    """
    _publish(clean_sales_frame(spark, data_dir), table)
    sales = spark.table(table)
    keyed = [
        (reports.baseline_metrics, ()),
        (reports.monthly_trend, ("invoice_month", "branch_group")),
        (reports.declining_accounts, ("customer_id",)),
        (reports.product_opportunity, ("stock_code", "description")),
        (reports.return_risk, ("customer_id", "branch_group")),
        (reports.branch_summary, ("branch_group",)),
    ]
    figures = [_figures(report(sales), report.__name__, key) for report, key in keyed]
    return reduce(DataFrame.unionAll, figures)


def _figures(report: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    measures = [
        F.struct(F.lit(field.name).alias("measure"), F.col(field.name).cast(SUM_MONEY_TYPE).alias("value"))
        for field in report.schema.fields
        if field.name not in key and isinstance(field.dataType, (LongType, DecimalType))
    ]
    row_key = F.array(*(F.col(column).cast("string") for column in key)).cast("array<string>")
    return report.select(F.lit(name).alias("report"), row_key.alias("row_key"), F.inline(F.array(*measures)))


# The dashboard's reports, and whether their size is bounded.  The others have a row
# for each account, so several tasks write them.
REPORT_FEEDS = {
    "monthly_trend": True,
    "declining_accounts": False,
    "product_opportunity": True,
    "return_risk": False,
    "branch_summary": True,
}


def export_dashboard_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dashboard reports as named CSV folders; list what was written.

    The clean rows are materialised once and all five reports read them.  The files
    of a folder, in name order, keep the order of the report.
    """
    out = job_folder(spark, "dashboard_feeds")
    sales = sinks.write_stage(clean_sales_frame(spark, data_dir), os.path.join(out, "_sales"))
    written = []
    for name, bounded in REPORT_FEEDS.items():
        report = getattr(reports, name)(sales)
        path = sinks.export_csv(report, os.path.join(out, f"{name}.csv"), single_file=bounded)
        rows = sinks.read_csv(spark, path, report.schema).count()
        written.append((name, rows, path))
    return spark.createDataFrame(written, "report string, rows bigint, path string")
