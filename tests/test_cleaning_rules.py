"""Cleaning rules on small hand-built lines (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import audit
from tallyspark.operators.cleaning import clean_transactions, cleaning_frame, normalize_lines
from tallyspark.schema import CLEAN_COLUMNS

from helpers import line, raw_frame, rules


@pytest.fixture
def rule_set(spark):
    return rules(spark)


def clean(spark, rows, rule_set):
    return clean_transactions(raw_frame(spark, rows), rule_set)


def test_edges_are_stripped_of_unicode_space_inner_spaces_stay(spark):
    rows = [line(description="\tRED  MUG ", country=" France ", invoice_no="500001 ")]
    out = normalize_lines(raw_frame(spark, rows)).collect()[0]
    assert out["description"] == "RED  MUG"
    assert out["country"] == "France"
    assert out["invoice_no"] == "500001"


def test_case_variants_collapse_into_one_line(spark, rule_set):
    rows = [line(description="red mug"), line(description="RED MUG")]
    frame = cleaning_frame(raw_frame(spark, rows), rule_set)
    a = audit.cleaning_audit(frame).collect()[0]
    assert a["duplicates_removed"] == 1
    assert a["clean_rows"] == 1


def test_non_product_codes_and_prefixes(spark, rule_set):
    codes = ["GIFT_1", "GIFTS", "dcgs9", "ADJUST9", None, "POST ", "12345a"]
    rows = [line(invoice_no=f"50000{i}", stock_code=c) for i, c in enumerate(codes)]
    kept = sorted((r["stock_code"] or "<null>") for r in clean(spark, rows, rule_set).collect())
    assert kept == ["12345A", "<null>", "GIFTS"]


def test_return_flag_is_a_case_sensitive_prefix(spark, rule_set):
    rows = [
        line(invoice_no="C1", quantity=-1),
        line(invoice_no="c1", quantity=-1),
        line(invoice_no=None, quantity=-1),
        line(invoice_no="1", quantity=-1),
    ]
    flags = {r["invoice_no"]: r["is_return"] for r in clean(spark, rows, rule_set).collect()}
    assert flags == {"C1": True, "c1": False, None: False, "1": False}


def test_line_revenue_rounds_half_to_even(spark, rule_set):
    rows = [line(invoice_no="1", unit_price=0.125), line(invoice_no="2", unit_price=0.375)]
    got = {r["invoice_no"]: r["revenue"] for r in clean(spark, rows, rule_set).collect()}
    assert got == {"1": Decimal("0.12"), "2": Decimal("0.38")}


def test_nan_price_and_missing_account_are_removed(spark, rule_set):
    rows = [line(invoice_no="1", unit_price=float("nan")), line(invoice_no="2", customer_id=None), line(invoice_no="3")]
    assert [r["invoice_no"] for r in clean(spark, rows, rule_set).collect()] == ["3"]


def test_branches_split_home_country_by_account_parity(spark, rule_set):
    rows = [
        line(invoice_no="1", customer_id=2, country="United Kingdom"),
        line(invoice_no="2", customer_id=3, country="United Kingdom"),
        line(invoice_no="3", customer_id=2, country="Channel Islands"),
        line(invoice_no="4", customer_id=5, country="france"),
        line(invoice_no="5", customer_id=7, country="Spain"),
    ]
    got = {r["invoice_no"]: (r["branch"], r["branch_group"]) for r in clean(spark, rows, rule_set).collect()}
    assert got == {
        "1": ("UK North", "UK North"),
        "2": ("UK South", "UK South"),
        "3": ("UK South", "UK South"),
        "4": ("Other", "International"),
        "5": ("Iberia", "Rest of Europe"),
    }


def test_canonical_description_is_most_frequent_with_smallest_tie(spark, rule_set):
    descs = ["B", "B", "A", "A", None, None, None]
    rows = [line(invoice_no=f"6000{i}", description=d) for i, d in enumerate(descs)]
    out = clean(spark, rows, rule_set).collect()
    assert len(out) == 7
    assert {r["description"] for r in out} == {"A"}


def test_standardised_lines_are_not_deduplicated_again(spark, rule_set):
    rows = [line(description="RED MUG"), line(description="RED MUG LARGE"), line(invoice_no="500002")]
    out = clean(spark, rows, rule_set).filter(F.col("invoice_no") == "500001").collect()
    assert len(out) == 2
    assert out[0]["description"] == out[1]["description"] == "RED MUG"


def test_rule_order_charges_each_row_once(spark, rule_set):
    rows = [line(customer_id=None, unit_price=0.0), line(customer_id=None, unit_price=0.0)]
    a = audit.cleaning_audit(cleaning_frame(raw_frame(spark, rows), rule_set)).collect()[0]
    assert (a["duplicates_removed"], a["no_customer_id_removed"], a["bad_price_removed"]) == (1, 1, 0)
    assert a["raw_rows"] == a["clean_rows"] + 2


def test_clean_table_has_declared_columns_and_types(spark, rule_set):
    df = clean(spark, [line()], rule_set)
    assert df.columns == CLEAN_COLUMNS
    types = dict(df.dtypes)
    assert types["unit_price"] == "decimal(18,4)"
    assert types["revenue"] == "decimal(18,2)"
    assert types["invoice_date"] == "timestamp_ntz"


def test_audit_of_empty_input(spark, rule_set):
    a = audit.cleaning_audit(cleaning_frame(raw_frame(spark, []), rule_set)).collect()[0]
    assert a["raw_rows"] == 0 and a["clean_rows"] == 0
    assert a["total_revenue"] is None and a["removed_pct"] is None


def test_quarantine_expands_heavily_repeated_lines(spark, rule_set):
    copies = audit.QUARANTINE_CHUNK * 2 + 7
    rows = [line()] * copies + [line(invoice_no="500009", customer_id=None)]
    removed = audit.removed_lines(cleaning_frame(raw_frame(spark, rows), rule_set))
    counts = {r["rule"]: r["n"] for r in removed.groupBy("rule").agg(F.count("*").alias("n")).collect()}
    assert counts == {"duplicate": copies - 1, "no_customer": 1}


def test_midnight_of_cutoff_is_year_two(spark, rule_set):
    from tallyspark.operators import reports

    rows = [
        line(invoice_no="1", invoice_date=dt.datetime(2010, 12, 1, 0, 0), unit_price=10.0),
        line(invoice_no="2", invoice_date=dt.datetime(2010, 11, 30, 23, 59), unit_price=5.0),
    ]
    p = reports.account_periods(clean(spark, rows, rule_set)).collect()[0]
    assert (p["y1_revenue"], p["y2_revenue"]) == (Decimal("5.00"), Decimal("10.00"))
