"""Physical plans: JVM-only reports, pruned scans, partial top-k, partition pruning."""

from collections import Counter

import pytest

from tallyspark.operators import audit, cleaning, invoices, products
from tallyspark.plans import jobs
from tallyspark.sources.tables import read_invoice_lines

from helpers import as_multiset, data_folder, line, raw_frame, rules


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return data_folder(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["clean_sales", "declining_accounts", "product_opportunity", "monthly_trend", "return_risk",
     "match_cancellations", "revenue_concentration", "cohort_retention", "cleaning_audit"],
)
def test_reports_run_without_python_evaluation(spark, small, name):
    plan = executed_plan(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_profile_scans_only_the_columns_it_needs(spark, small):
    df = jobs.top_countries(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "country" in scan and "description" not in scan and "stock_code" not in scan


def test_top_k_per_group_limits_before_the_shuffle(spark, small):
    plan = executed_plan(jobs.top_accounts_per_branch(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_month_filter_prunes_the_published_table(spark, small):
    jobs.load_sales_table(spark, small, table="sales_plan_test")
    df = spark.table("sales_plan_test").filter("invoice_month = '2010-03'")
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(invoice_month" in plan
    assert df.count() == spark.table("sales_plan_test").filter("invoice_month = '2010-03'").count()


def test_cleaning_frame_computes_the_deduplication_once(spark, small):
    frame = cleaning.cleaning_frame(read_invoice_lines(spark, small), jobs.rules_for(spark, small))
    frame.collect()
    final = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "isFinalPlan=true" in final
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_cleaning_and_product_reports_shuffle_lines_once(spark, small):
    sales = jobs.clean_sales_frame(spark, small)
    sales.collect()
    final = sales._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
    assert final.count("Exchange hashpartitioning") == 1
    report = executed_plan(jobs.product_opportunity(spark, small)).split("Initial Plan")[0]
    # Further exchanges carry sums and distinct keys of each product.
    assert report.count("FileScan parquet") == report.count("REPARTITION_BY_COL") == 1


def test_common_codes_are_spread_over_tasks(spark, small, monkeypatch):
    expected = as_multiset(jobs.clean_sales_frame(spark, small).collect())
    monkeypatch.setattr(cleaning, "MIN_COMMON_LINES", 50)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        norm = cleaning.normalize_lines(read_invoice_lines(spark, small))
        common = cleaning.common_codes(norm)
        sales = jobs.clean_sales_frame(spark, small)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    counts = Counter(row.stock_code for row in norm.select("stock_code").collect())
    limit = max(50, 2 * counts.total() // 200)
    assert common
    assert set(common) == {code for code, lines in counts.items() if lines > limit}
    assert as_multiset(sales.collect()) == expected
    assert "Union" in executed_plan(sales)


def test_removed_lines_come_from_one_pass_over_the_lines(spark):
    raw = raw_frame(spark, [line()] * 3 + [line(customer_id=None)] * 2 + [line(stock_code="10002")])
    removed = audit.removed_lines(cleaning.tagged_lines(raw, rules(spark)))
    assert removed._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
    assert Counter(row.rule for row in removed.collect()) == {"duplicate": 3, "no_customer": 1}


def test_returns_are_matched_among_products_that_came_back(spark):
    rows = [line(invoice_no=f"5{n:05d}", stock_code=f"2{n % 50:04d}", quantity=n) for n in range(500)]
    rows.append(line(invoice_no="C600001", stock_code="20007", quantity=-1))
    sales = cleaning.clean_transactions(raw_frame(spark, rows), rules(spark), standardize=False)
    matched = invoices.match_cancellations(sales)
    [found] = matched.collect()
    assert (found.return_invoice_no, found.sale_invoice_no, found.sold_quantity) == ("C600001", "500457", 457)
    assert "Join LeftSemi" in matched._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("standardize", [True, False])
def test_larger_tables_are_cleaned_by_more_tasks(spark, small, monkeypatch, standardize):
    expected = as_multiset(jobs.clean_sales_frame(spark, small, standardize).collect())
    lines = read_invoice_lines(spark, small).count()
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", lines // 20)
    sales = jobs.clean_sales_frame(spark, small, standardize)
    assert sales.rdd.getNumPartitions() >= 20
    assert as_multiset(sales.collect()) == expected


def test_copies_across_extracts_are_found_with_one_shuffle_of_the_lines(spark, small):
    plan = executed_plan(jobs.cross_extract_duplicates(spark, small)).split("Initial Plan")[0]
    by_line = [part for part in plan.splitlines() if "Exchange hashpartitioning(" in part and "invoice_no" in part]
    assert len(by_line) == 1


def joined_rows(df) -> int:
    """Rows that all joins of ``df`` made when it last ran."""
    rows, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif name.endswith("JoinExec"):
            rows += node.metrics().apply("numOutputRows").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return rows


def test_sibling_products_cost_their_buyers_and_common_buyers_alone(spark):
    colours, own = 30, 20
    # Account 0 buys every colour, the others one each.
    buyers = spark.createDataFrame(
        [(f"{10000 + c}", f"COLOUR{c} CUP", n and c * own + n) for c in range(colours) for n in range(own + 1)],
        "stock_code string, description string, customer_id bigint",
    )
    found = products.sibling_product_reach(buyers)
    rows = found.collect()
    assert len(rows) == colours * (colours - 1) // 2 and {row.buyers_both for row in rows} == {1}
    # A pair is formed, has one common buyer, and is joined with their number.
    assert joined_rows(found) <= 3 * len(rows) + colours * (own + 1)


def test_sibling_products_with_odd_rows(spark):
    buyers = spark.createDataFrame(
        [
            ("1", "RED  TIN CUP", 1), ("1", "RED  TIN CUP", 1), ("1", "RED  TIN CUP", 2), ("1", "RED  TIN CUP", None),
            ("2", "BLUE TIN CUP", 1), ("2", "BLUE TIN CUP", None), ("2", None, 2),
            ("3", "RED TIN CUP", 1), ("4", "RED OLD CUP", 2), ("5", None, 1), ("6", "", 1), (None, "PINK TIN CUP", 1),
        ],
        "stock_code string, description string, customer_id bigint",
    )
    assert sorted(tuple(row) for row in products.sibling_product_reach(buyers).collect()) == [
        ("1", "2", "RED", "BLUE", 2, 1, 2),
        ("1", "4", "TIN", "OLD", 2, 1, 1),
        ("2", "3", "BLUE", "RED", 1, 1, 1),
        ("3", "4", "TIN", "OLD", 1, 1, 0),
    ]
