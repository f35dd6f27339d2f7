"""Readers for the raw tables of a data folder.

A data folder holds one Parquet table per name (``invoice_lines.parquet``,
``extracts.parquet``, ``country_branches.parquet``, ``excluded_codes.parquet``).
Every reader declares its schema, and ``conform_raw`` maps NaN prices to NULL
because Spark treats NaN as a value (``NaN > 0`` is true) while the cleaning
rules treat it as missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.schema import (
    ACCOUNT_MOVES_SCHEMA,
    COUNTRY_BRANCHES_SCHEMA,
    EXCLUDED_CODES_SCHEMA,
    EXTRACT_MANIFESTS_SCHEMA,
    EXTRACTS_SCHEMA,
    RAW_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform_raw(df: DataFrame) -> DataFrame:
    """Apply the raw types and turn NaN prices into NULL (a missing price)."""
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name).cast(field.dataType)
        if field.name == "unit_price":
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


# Optional floor on the number of partitions the raw scan feeds into the first
# stage.  Input splits never cut a Parquet row group, so a file written as one
# large row group is read by one task; setting this spreads such a scan over
# the cluster with one shuffle.  Rows are hashed on a per-row id, which is
# unique (so no key can skew it) and reproducible when a split is re-read, and
# needs none of the sorting a round-robin repartition does to stay
# deterministic.  Unset, the scan's own splits are used, which is right
# whenever the input has many files or row groups.
MIN_SCAN_PARTITIONS_CONF = "tallyspark.scan.minPartitions"


def spread_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than the configured floor."""
    floor = df.sparkSession.conf.get(MIN_SCAN_PARTITIONS_CONF, None)
    if floor and df.rdd.getNumPartitions() < int(floor):
        return df.repartition(int(floor), F.monotonically_increasing_id())
    return df


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines under the declared raw schema, NaN prices as NULL."""
    df = spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "invoice_lines"))
    return conform_raw(spread_scan(df))


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EXTRACTS_SCHEMA).parquet(table_path(data_dir, "extracts"))


def read_country_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(COUNTRY_BRANCHES_SCHEMA).parquet(table_path(data_dir, "country_branches"))


def read_excluded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EXCLUDED_CODES_SCHEMA).parquet(table_path(data_dir, "excluded_codes"))


def read_extract_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EXTRACT_MANIFESTS_SCHEMA).parquet(table_path(data_dir, "extract_manifests"))


def read_account_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ACCOUNT_MOVES_SCHEMA).parquet(table_path(data_dir, "account_moves"))
