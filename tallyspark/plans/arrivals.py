"""Profiles of extracts, each made once on arrival.

A profile tells an extract's size, gaps and repeats, and how many invoices, accounts,
products, descriptions and countries no earlier extract had.  The state folder keeps

* ``arrived/run=N``  -- the lines that run N profiled;
* ``seen/run=N``     -- values and lines that appeared first in run N;
* ``profiles/run=N`` -- one row for each extract of run N;
* ``manifests``      -- which extracts each finished run profiled.

A run reads the lines of new extracts and what was seen before, never older lines.  It
is recorded last, so a stopped run is redone and finished profiles never change.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.hashing import row_hash
from tallyspark.plans.refresh import latest_manifest, write_manifest
from tallyspark.schema import SOURCE_COLUMNS
from tallyspark.sources.ingest import arrival_order, of_extracts
from tallyspark.sources.sinks import write_stage

# Columns whose values are followed, and the figure that counts the new ones.
FOLLOWED = {
    "invoice_no": "new_invoices",
    "customer_id": "new_customers",
    "stock_code": "new_stock_codes",
    "description": "new_descriptions",
    "country": "new_countries",
}

SEEN_SCHEMA = "kind string, value string, run int"
PROFILE_SCHEMA = (
    "extract_id bigint, rows bigint, repeated_rows bigint, no_customer_rows bigint, no_description_rows bigint, "
    "unpriced_rows bigint, cancellation_lines bigint, "
    + ", ".join(f"{figure} bigint" for figure in FOLLOWED.values())
    + ", run int"
)


def known_order(lines: DataFrame, extracts: DataFrame) -> list[int]:
    """Ids of extracts with lines in the order they arrived, without undeclared ones."""
    declared = {row.extract_id for row in extracts.select("extract_id").collect()}
    return [one for one in dict.fromkeys(arrival_order(lines, extracts)) if one is not None and one in declared]


def _first_seen(lines: DataFrame) -> DataFrame:
    """Each value of the followed columns, and each line, with the first ``place`` that has it."""
    # Two hash values stand for a line; two lines share both once in 2^128 pairs.
    line = F.concat_ws("-", *(F.hex(row_hash(SOURCE_COLUMNS, seed)) for seed in (1, 2)))
    values = [F.struct(F.lit("line").alias("kind"), line.alias("value"))] + [
        F.struct(F.lit(column).alias("kind"), F.col(column).cast("string").alias("value")) for column in FOLLOWED
    ]
    return (
        lines.select("place", F.inline(F.array(*values)))
        .where("value is not null")
        .groupBy("kind", "value")
        .agg(F.min("place").alias("place"))
    )


def profile_arrivals(
    lines: DataFrame,
    extracts: DataFrame,
    state_dir: str,
    max_extracts: int | None = None,
    order: list[int] | None = None,
    stop_before_commit: bool = False,
) -> list[int]:
    """Profile extracts without a profile (all, or the next ``max_extracts``); return their ids.

    ``order`` is the ``known_order`` of the lines, if the caller knows it.
    ``stop_before_commit`` leaves what a run interrupted before its last step leaves.
    """
    spark = lines.sparkSession
    manifest = latest_manifest(spark, state_dir) or {"run": 0, "profiled": []}
    pending = [one for one in (order or known_order(lines, extracts)) if one not in manifest["profiled"]]
    todo = pending[:max_extracts]
    if not todo:
        return []
    run = manifest["run"] + 1
    place = F.array_position(F.array(*map(F.lit, todo)), F.col("extract_id"))
    arrived = write_stage(
        lines.where(of_extracts(todo)).select(*SOURCE_COLUMNS, "extract_id", place.alias("place")),
        os.path.join(state_dir, "arrived", f"run={run}"),
    )
    first = _first_seen(arrived)
    if manifest["run"]:
        seen = spark.read.schema(SEEN_SCHEMA).parquet(os.path.join(state_dir, "seen")).where(F.col("run") < run)
        first = first.join(seen, ["kind", "value"], "left_anti")
    first = write_stage(first, os.path.join(state_dir, "seen", f"run={run}"))

    def new(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    fresh = first.groupBy("place").agg(
        new("line").alias("new_lines"), *(new(column).alias(figure) for column, figure in FOLLOWED.items())
    )
    counted = arrived.groupBy("extract_id", "place").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("no_customer_rows"),
        F.count_if(F.col("description").isNull()).alias("no_description_rows"),
        F.count_if(F.col("unit_price") <= 0).alias("unpriced_rows"),
        F.count_if(F.col("invoice_no").startswith("C")).alias("cancellation_lines"),
    )
    # One row for each extract of the run.
    profiles = counted.join(fresh, "place", "left").na.fill(0).withColumn("repeated_rows", F.col("rows") - F.col("new_lines"))
    columns = [part.split()[0] for part in PROFILE_SCHEMA.split(", ")][:-1]
    write_stage(profiles.select(*columns), os.path.join(state_dir, "profiles", f"run={run}"))
    if stop_before_commit:
        return []
    write_manifest(spark, state_dir, {"run": run, "profiled": manifest["profiled"] + todo})
    return todo


def extract_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """The profiles of all extracts whose run was finished."""
    manifest = latest_manifest(spark, state_dir)
    if not manifest:
        return spark.createDataFrame([], PROFILE_SCHEMA).drop("run")
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(os.path.join(state_dir, "profiles"))
    return profiles.where(F.col("run") <= manifest["run"]).drop("run")
