"""Laws that tie queries together, checked on the odd-rows folder."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import audit, customers, invoices, products, reports
from tallyspark.operators.cleaning import cleaning_frame, clean_rows, normalize_lines
from tallyspark.plans import jobs
from tallyspark.schema import SOURCE_COLUMNS
from tallyspark.sources.tables import read_invoice_lines

from helpers import data_folder
from helpers import as_multiset


@pytest.fixture(scope="module")
def odd(data_root):
    return data_folder(data_root, "odd")


@pytest.fixture(scope="module")
def frame(spark, odd):
    return cleaning_frame(read_invoice_lines(spark, odd), jobs.rules_for(spark, odd)).persist()


def test_raw_rows_split_into_clean_rows_and_removals(frame):
    a = audit.cleaning_audit(frame).collect()[0]
    removed = a["duplicates_removed"] + a["no_customer_id_removed"] + a["non_product_removed"] + a["bad_price_removed"]
    assert a["raw_rows"] == a["clean_rows"] + removed


def test_removed_and_kept_rows_rebuild_the_normalised_input(spark, odd, frame):
    removed = audit.removed_lines(frame).select(*SOURCE_COLUMNS)
    kept = frame.filter(F.col("rule").isNull()).select(*SOURCE_COLUMNS)
    rebuilt = removed.unionByName(kept)
    normalised = normalize_lines(read_invoice_lines(spark, odd))
    assert as_multiset(rebuilt.collect()) == as_multiset(normalised.collect())
    per_rule = {r["rule"]: r["n"] for r in audit.removed_lines(frame).groupBy("rule").agg(F.count("*").alias("n")).collect()}
    a = audit.cleaning_audit(frame).collect()[0]
    assert per_rule.get("duplicate", 0) == a["duplicates_removed"]
    assert per_rule.get("no_customer", 0) == a["no_customer_id_removed"]


def test_description_changes_sum_to_standardised_lines(spark, odd, frame):
    changes = jobs.description_changes(spark, odd).agg(F.sum("lines")).collect()[0][0] or 0
    assert changes == audit.cleaning_audit(frame).collect()[0]["descriptions_standardised"]
    conflicts = jobs.description_conflicts(spark, odd).count()
    assert conflicts == audit.cleaning_audit(frame).collect()[0]["codes_with_multiple_desc"]


def test_clean_rows_carry_canonical_descriptions(spark, odd, frame):
    canon = jobs.canonical_descriptions(spark, odd)
    sales = clean_rows(frame)
    mismatched = sales.join(canon, "stock_code").filter(~sales["description"].eqNullSafe(canon["description"]))
    assert mismatched.count() == 0


def test_money_agrees_across_reports(spark, odd, frame):
    sales = clean_rows(frame)
    base = reports.baseline_metrics(sales).collect()[0]
    trend = {
        r[0]: r[1]
        for r in reports.monthly_trend(sales).groupBy("branch_group").agg(F.sum("sales")).collect()
    }
    branch = {r["branch_group"]: r["sales"] for r in reports.branch_summary(sales).collect()}
    assert trend == branch
    assert sum(v for v in branch.values() if v is not None) == base["sales_value"]
    assert base["net_revenue"] == base["sales_value"] + base["returns_value"]
    totals = invoices.invoice_totals(sales).agg(F.sum("value")).collect()[0][0]
    assert totals == base["net_revenue"]


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = read_invoice_lines(spark, odd)
    rules = jobs.rules_for(spark, odd)
    one = clean_rows(cleaning_frame(raw.coalesce(1), rules))
    many = clean_rows(cleaning_frame(raw.repartition(17), rules))
    assert as_multiset(reports.monthly_trend(one).collect()) == as_multiset(reports.monthly_trend(many).collect())
    assert as_multiset(customers.revenue_concentration(one).collect()) == as_multiset(
        customers.revenue_concentration(many).collect()
    )


def test_linked_codes_match_union_find(spark, odd):
    from tallyspark.operators.cleaning import surviving_lines

    kept = surviving_lines(read_invoice_lines(spark, odd), jobs.rules_for(spark, odd))
    got = {(r["stock_code"], r["component"], r["codes"]) for r in products.linked_product_codes(kept).collect()}
    edges = kept.filter("stock_code is not null and description is not null").select("stock_code", "description").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_desc = {}
    for e in edges:
        by_desc.setdefault(e["description"], []).append(e["stock_code"])
        find(e["stock_code"])
    for codes in by_desc.values():
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for code in parent:
        groups.setdefault(find(code), []).append(code)
    expected = {(c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    assert got == expected


def test_every_return_matches_an_earlier_sale_when_one_exists(spark, odd, frame):
    matches = invoices.match_cancellations(clean_rows(frame))
    assert matches.count() == clean_rows(frame).filter("is_return").count()
    assert matches.filter("sale_date > return_date").count() == 0


def test_a_long_chain_of_codes_is_linked_in_few_rounds(spark):
    # Each made-up code shares a description with the next one; names are in mixed order.
    codes = [f"{number * 389 % 1000:05d}" for number in range(1000)]
    rows = [(code, f"D{number + step}") for number, code in enumerate(codes) for step in (0, 1)]
    rows += [("A1", "ALONE"), ("B1", "PAIR"), ("B2", "PAIR")]
    kept = spark.createDataFrame(rows, "stock_code string, description string")
    found = products.linked_product_codes(kept, max_rounds=15).collect()
    assert {(row.component, row.codes) for row in found} == {("00000", 1000), ("B1", 2)}
    assert len(found) == 1002
