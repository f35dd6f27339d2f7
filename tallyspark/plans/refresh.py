"""Keep the published sales table current as extracts arrive.

State under ``state_dir``:

* ``arrived/run=R/`` -- clean lines of the extracts that run R applies;
* ``lines/run=R/invoice_month=M/`` -- kept, de-duplicated normalised lines
  first seen by run R;
* ``votes/run=R/``                -- kept lines per (code, description) after run R;
* ``code_months/run=R/``          -- the months each code has kept lines in;
* ``canonical/run=R/``            -- canonical description per code after run R;
* ``sales/run=R/invoice_month=M/`` -- clean rows of month M as rebuilt by run R;
* ``manifests/run=R/``            -- what run R committed: applied extracts, the
  line runs, and for each month the run holding its current rows.

A run lands new distinct lines, adds their votes to the vote table (so
canonical descriptions are recomputed from a table the size of the
catalogue, not from every stored line), and rebuilds only the months that
changed: months of new lines (late lines included) and months holding a
code whose canonical description moved.  It
commits by writing its manifest last.  Readers follow the newest manifest, so
they always see one complete version; a run stopped before its manifest is
redone by the next run, which overwrites the stopped run's folders.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.months import in_months, months_in
from tallyspark.operators.cleaning import (
    description_votes,
    enrich,
    standardize_descriptions,
    stats_from_votes,
    surviving_lines,
)
from tallyspark.operators.rules import RuleSet
from tallyspark.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_SCHEMA, SOURCE_COLUMNS
from tallyspark.sources.ingest import _exists, arrival_order, of_extracts
from tallyspark.sources.sinks import laid_out, write_stage

LINES_SCHEMA = T.StructType(
    [f for f in RAW_SCHEMA.fields if f.name in SOURCE_COLUMNS]
    + [T.StructField("run", T.IntegerType()), T.StructField("invoice_month", T.StringType())]
)
CANONICAL_SCHEMA = T.StructType(
    [T.StructField("stock_code", T.StringType()), T.StructField("canonical", T.StringType())]
)
VOTES_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
CODE_MONTHS_SCHEMA = T.StructType(
    [T.StructField("stock_code", T.StringType()), T.StructField("invoice_month", T.StringType())]
)
SALES_STATE_SCHEMA = T.StructType(
    [f for f in CLEAN_SCHEMA.fields if f.name != "invoice_month"]
    + [T.StructField("run", T.IntegerType()), T.StructField("invoice_month", T.StringType())]
)


def latest_manifest(spark: SparkSession, state_dir: str) -> dict | None:
    path = os.path.join(state_dir, "manifests")
    if not _exists(spark, path):
        return None
    rows = spark.read.schema("doc string, run int").json(path).orderBy(F.col("run").desc()).limit(1).collect()
    return json.loads(rows[0]["doc"]) if rows else None


def write_manifest(spark: SparkSession, state_dir: str, doc: dict) -> None:
    frame = spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "doc string").coalesce(1)
    frame.write.mode("overwrite").json(os.path.join(state_dir, "manifests", f"run={doc['run']}"))


def _lines(spark: SparkSession, state_dir: str, runs: list[int], months: list[str] | None = None) -> DataFrame:
    lines = spark.read.schema(LINES_SCHEMA).parquet(os.path.join(state_dir, "lines"))
    keep = F.col("run").isin(runs)
    if months is not None:
        keep = keep & in_months(months)
    return lines.filter(keep).select(*SOURCE_COLUMNS, "invoice_month")


def _canonical(spark: SparkSession, state_dir: str, run: int) -> DataFrame:
    return spark.read.schema(CANONICAL_SCHEMA).parquet(os.path.join(state_dir, "canonical", f"run={run}"))


def _state(spark: SparkSession, state_dir: str, name: str, run: int, schema: T.StructType) -> DataFrame:
    if not run:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(state_dir, name, f"run={run}"))


def refresh(
    lines: DataFrame,
    extracts: DataFrame,
    rules: RuleSet,
    state_dir: str,
    max_extracts: int | None = None,
    stop_before_commit: bool = False,
    order: list[int | None] | None = None,
) -> int | None:
    """Apply pending extracts (all, or the next ``max_extracts``); return the run id.

    Returns None when nothing is pending.  ``order`` is the ``arrival_order`` of
    the lines, if the caller knows it; otherwise the lines are read to find it.  ``stop_before_commit`` leaves the
    run's data written but not committed, the state a run interrupted before
    its last step leaves behind.
    """
    spark = lines.sparkSession
    manifest = latest_manifest(spark, state_dir) or {"run": 0, "applied": [], "line_runs": [], "months": {}}
    applied = manifest["applied"]
    todo = [i for i in (arrival_order(lines, extracts) if order is None else order) if i not in applied]
    if max_extracts is not None:
        todo = todo[:max_extracts]
    if not todo:
        return None
    run = manifest["run"] + 1

    # Written once, because the months, the duplicate check and the layout read them.
    candidates = write_stage(
        surviving_lines(lines.filter(of_extracts(todo)), rules).withColumn(
            "invoice_month", F.date_format("invoice_date", "yyyy-MM")
        ),
        os.path.join(state_dir, "arrived", f"run={run}"),
    )
    fresh = candidates
    if manifest["line_runs"]:
        # Only months the new lines fall in can hold their duplicates, so the
        # old lines are read with partition pruning on those months.
        old = _lines(spark, state_dir, manifest["line_runs"], months_in(candidates))
        keys = SOURCE_COLUMNS + ["invoice_month"]
        fresh = candidates.join(old, [candidates[c].eqNullSafe(old[c]) for c in keys], "left_anti")
    laid_out(fresh, ["invoice_month"], ["customer_id", "invoice_date"]).write.mode("overwrite").partitionBy(
        "invoice_month"
    ).parquet(os.path.join(state_dir, "lines", f"run={run}"))
    line_runs = manifest["line_runs"] + [run]
    all_lines = _lines(spark, state_dir, line_runs)

    new_lines = _lines(spark, state_dir, [run])
    previous = manifest["run"]
    votes = (
        _state(spark, state_dir, "votes", previous, VOTES_SCHEMA)
        .unionByName(description_votes(new_lines.filter(F.col("stock_code").isNotNull())).select(
            "stock_code", "description", F.col("n").cast("bigint")
        ))
        .groupBy("stock_code", "description")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    votes.write.mode("overwrite").parquet(os.path.join(state_dir, "votes", f"run={run}"))
    code_months = (
        _state(spark, state_dir, "code_months", previous, CODE_MONTHS_SCHEMA)
        .unionByName(new_lines.filter(F.col("stock_code").isNotNull()).select("stock_code", "invoice_month"))
        .distinct()
    )
    code_months.write.mode("overwrite").parquet(os.path.join(state_dir, "code_months", f"run={run}"))
    stats_from_votes(_state(spark, state_dir, "votes", run, VOTES_SCHEMA)).select("stock_code", "canonical").write.mode(
        "overwrite"
    ).parquet(os.path.join(state_dir, "canonical", f"run={run}"))
    canonical = _canonical(spark, state_dir, run)
    months = set(months_in(new_lines))
    if previous:
        before = _canonical(spark, state_dir, previous)
        moved = (
            canonical.alias("n")
            .join(before.alias("o"), F.col("n.stock_code") == F.col("o.stock_code"), "full_outer")
            .filter(~F.col("n.canonical").eqNullSafe(F.col("o.canonical")))
            .select(F.coalesce(F.col("n.stock_code"), F.col("o.stock_code")).alias("stock_code"))
        )
        index = _state(spark, state_dir, "code_months", run, CODE_MONTHS_SCHEMA)
        months |= set(months_in(index.join(moved, "stock_code", "left_semi")))
    months_list = sorted(months)
    if months_list:
        subset = all_lines.filter(in_months(months_list)).select(*SOURCE_COLUMNS)
        rebuilt = enrich(standardize_descriptions(subset, canonical), rules)
        laid_out(rebuilt, ["invoice_month"], ["customer_id", "invoice_date"]).write.mode("overwrite").partitionBy(
            "invoice_month"
        ).parquet(
            os.path.join(state_dir, "sales", f"run={run}")
        )
    if stop_before_commit:
        return None
    month_runs = dict(manifest["months"])
    month_runs.update({m: run for m in months_list})
    write_manifest(
        spark,
        state_dir,
        {
            "run": run,
            "applied": applied + todo,
            "line_runs": line_runs,
            "months": month_runs,
        },
    )
    return run


def published_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The published sales table as of the newest committed run."""
    manifest = latest_manifest(spark, state_dir)
    if not manifest or not manifest["months"]:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    sales = spark.read.schema(SALES_STATE_SCHEMA).parquet(os.path.join(state_dir, "sales"))
    by_run: dict[int, list[str]] = {}
    for month, run in manifest["months"].items():
        by_run.setdefault(run, []).append(month)
    keep = F.lit(False)
    for run, months in sorted(by_run.items()):
        keep = keep | ((F.col("run") == run) & in_months(months))
    return sales.filter(keep).select(*CLEAN_COLUMNS)
