"""Builders for small hand-made inputs and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.rules import RuleSet, load_rules
from tallyspark.schema import (
    COUNTRY_BRANCHES_SCHEMA,
    EXCLUDED_CODES_SCHEMA,
    RAW_SCHEMA,
)

# Rule tables in the shape of the real ones (codes, prefixes, branch map).
EXCLUDED = [
    (1, "POST", "exact"), (2, "DOT", "exact"), (3, "M", "exact"), (4, "C2", "exact"), (5, "D", "exact"),
    (6, "S", "exact"), (7, "BANK CHARGES", "exact"), (8, "ADJUST", "exact"), (9, "ADJUST2", "exact"),
    (10, "AMAZONFEE", "exact"), (11, "CRUK", "exact"), (12, "PADS", "exact"), (13, "TEST001", "exact"),
    (14, "TEST002", "exact"), (15, "B", "exact"), (16, "GIFT", "exact"), (17, "SP1002", "exact"),
    (18, "DCGSSGIRL", "exact"), (19, "DCGSSBOY", "exact"), (20, "GIFT_", "prefix"), (21, "DCGS", "prefix"),
    (22, "ADJUST", "prefix"),
]
BRANCHES = [
    ("United Kingdom", "UK South", "UK South"), ("Channel Islands", "UK South", "UK South"),
    ("EIRE", "Ireland", "Ireland"), ("France", "France", "France"), ("Germany", "DACH", "DACH"),
    ("Austria", "DACH", "DACH"), ("Belgium", "Benelux", "Benelux"), ("Spain", "Iberia", "Rest of Europe"),
    ("Australia", "APAC", "International"), ("Unspecified", "Other", "International"),
]

T0 = dt.datetime(2010, 3, 1, 10, 0)


def line(
    invoice_no="500001",
    stock_code="10001",
    description="RED MUG",
    quantity=1,
    invoice_date=T0,
    unit_price=2.0,
    customer_id=12001,
    country="France",
    extract_id=7001,
):
    return (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, extract_id)


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def rules(spark: SparkSession) -> RuleSet:
    excluded = spark.createDataFrame(EXCLUDED, EXCLUDED_CODES_SCHEMA)
    branches = spark.createDataFrame(BRANCHES, COUNTRY_BRANCHES_SCHEMA)
    return load_rules(excluded, branches)


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> list[str]:
    return sorted(repr(tuple(normalise(v) for v in r)) for r in rows)


PROJECT_TABLES = (
    "invoice_lines", "extracts", "excluded_codes", "country_branches", "extract_manifests", "account_moves",
)


def data_folder(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables of ``folder`` as views."""
    con = duckdb.connect()
    for table in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con
