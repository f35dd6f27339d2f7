"""Declared schemas of the raw and clean tables.

Raw extracts are always read under ``RAW_SCHEMA``: types are declared, never
inferred, so a malformed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns an extract row carries; they identify a line for
# duplicate detection (the extract that delivered it is not part of it).
SOURCE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("invoice_date", T.TimestampNTZType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("extract_id", T.LongType(), True),
    ]
)

EXTRACTS_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("sheet_name", T.StringType(), True),
        T.StructField("period_start", T.TimestampNTZType(), True),
        T.StructField("period_end", T.TimestampNTZType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
    ]
)

# The sender's own figures for the one to three batches of an extract.
EXTRACT_MANIFESTS_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType(), True),
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("unit_total", T.LongType(), True),
    ]
)

# Accounts that moved their business to another country.
ACCOUNT_MOVES_SCHEMA = T.StructType(
    [
        T.StructField("move_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("moved_at", T.TimestampNTZType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

COUNTRY_BRANCHES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("branch", T.StringType(), True),
        T.StructField("branch_group", T.StringType(), True),
    ]
)

EXCLUDED_CODES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType(), True),
        T.StructField("code", T.StringType(), True),
        T.StructField("match_kind", T.StringType(), True),
    ]
)

PRICE_TYPE = T.DecimalType(18, 4)
LINE_MONEY_TYPE = T.DecimalType(18, 2)
SUM_MONEY_TYPE = T.DecimalType(28, 2)
PCT_TYPE = T.DecimalType(12, 1)
SHARE_TYPE = T.DecimalType(5, 1)

CLEAN_COLUMNS = SOURCE_COLUMNS + [
    "is_return",
    "revenue",
    "invoice_month",
    "branch",
    "branch_group",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("invoice_date", T.TimestampNTZType(), True),
        T.StructField("unit_price", PRICE_TYPE, True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("is_return", T.BooleanType(), True),
        T.StructField("revenue", LINE_MONEY_TYPE, True),
        T.StructField("invoice_month", T.StringType(), True),
        T.StructField("branch", T.StringType(), True),
        T.StructField("branch_group", T.StringType(), True),
    ]
)
