"""Landing raw extracts into the raw stage, in full or incrementally.

The raw stage is Parquet partitioned by ``extract_id``.  Next to it a small
``landed`` table records which extracts are complete.  A run writes the rows
of the extracts it lands (dynamic partition overwrite, so a half-written
extract from a stopped run is replaced, never doubled) and only then records
them; readers join the stage with the ``landed`` records, so an extract is
visible whole or not at all.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.joins import broadcast_if_small
from tallyspark.sources.sinks import hashed_layout, laid_out
from tallyspark.schema import RAW_SCHEMA

STAGE_COLUMNS = [f.name for f in RAW_SCHEMA.fields] + ["sheet_name", "exported_at"]


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append extract batches by column name, keeping every row (repeats included).

    Columns missing from a batch are NULL in its rows, so sheets that gained
    or lost a column still line up.
    """
    if not batches:
        raise ValueError("no batches to append")
    result = batches[0]
    for batch in batches[1:]:
        result = result.unionByName(batch, allowMissingColumns=True)
    return result


def with_extract_info(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Raw rows with their extract's sheet and export time (NULL when unknown).

    The extracts table has one row per delivered sheet; it is broadcast only
    after its size has been checked, and joined normally otherwise.
    """
    info = extracts.select("extract_id", "sheet_name", "exported_at").dropDuplicates(["extract_id"])
    return lines.join(broadcast_if_small(info), "extract_id", "left").select(*STAGE_COLUMNS)


def land_all(lines: DataFrame, extracts: DataFrame, stage_dir: str) -> DataFrame:
    """Full load: write every row with its extract info, then return the stage."""
    spark = lines.sparkSession
    staged = with_extract_info(lines, extracts)
    laid_out(staged, ["extract_id"], ["invoice_date"]).write.mode("overwrite").partitionBy("extract_id").parquet(
        os.path.join(stage_dir, "raw")
    )
    ids = staged.select("extract_id").distinct().withColumn("landed_at", F.current_timestamp())
    ids.write.mode("overwrite").parquet(os.path.join(stage_dir, "landed"))
    return read_stage(spark, stage_dir)


def _landed_ids(spark: SparkSession, stage_dir: str) -> DataFrame | None:
    path = os.path.join(stage_dir, "landed")
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).select("extract_id").distinct()


def arrival_order(lines: DataFrame, extracts: DataFrame) -> list[int | None]:
    """Extract ids that have rows, in arrival order.

    Arrival order is ``exported_at``; ids missing from the extracts table come
    last, by id.  The list has one entry per extract (a bounded number).
    """
    present = lines.select("extract_id").distinct()
    ordered = present.join(extracts.select("extract_id", "exported_at"), "extract_id", "left").orderBy(
        F.col("exported_at").asc_nulls_last(), F.col("extract_id").asc_nulls_last()
    )
    return [r["extract_id"] for r in ordered.select("extract_id").collect()]


def pending_extracts(spark: SparkSession, order: list[int | None], stage_dir: str) -> list[int | None]:
    """The extract ids of ``order`` that are not yet landed."""
    landed = _landed_ids(spark, stage_dir)
    done = {r["extract_id"] for r in landed.collect()} if landed is not None else set()
    return [i for i in order if i not in done]


def of_extracts(ids: list[int | None]) -> Column:
    """Whether a line came with one of the extracts ``ids`` (None: an unknown one)."""
    chosen = F.col("extract_id").isin([i for i in ids if i is not None])
    return chosen | F.col("extract_id").isNull() if None in ids else chosen


def land_increment(
    lines: DataFrame,
    extracts: DataFrame,
    stage_dir: str,
    max_extracts: int | None = None,
    record: bool = True,
    order: list[int | None] | None = None,
) -> list[int | None]:
    """Land the next pending extracts (all, or the first ``max_extracts``).

    Returns the ids landed.  ``order`` is the ``arrival_order`` of the lines, if
    the caller knows it; otherwise the lines are read to find it.  ``record=False`` writes the rows but not the
    landed record, which is exactly the state a run stopped between the two
    steps leaves behind; the next run lands those extracts again and
    overwrites their partitions.
    """
    spark = lines.sparkSession
    todo = pending_extracts(spark, arrival_order(lines, extracts) if order is None else order, stage_dir)
    if max_extracts is not None:
        todo = todo[:max_extracts]
    if not todo:
        return []
    rows = with_extract_info(lines.filter(of_extracts(todo)), extracts)
    (
        hashed_layout(rows, ["extract_id"], ["invoice_no"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_id")
        .parquet(os.path.join(stage_dir, "raw"))
    )
    if record:
        records = spark.createDataFrame([(i,) for i in todo], "extract_id bigint").withColumn(
            "landed_at", F.current_timestamp()
        )
        records.write.mode("append").parquet(os.path.join(stage_dir, "landed"))
    return todo


def read_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """The raw stage: rows of landed extracts only, in the stage column order."""
    raw_path = os.path.join(stage_dir, "raw")
    landed = _landed_ids(spark, stage_dir)
    if landed is None or not _exists(spark, raw_path):
        return spark.createDataFrame([], _stage_schema())
    raw = spark.read.parquet(raw_path)
    visible = raw.join(landed, raw["extract_id"].eqNullSafe(landed["extract_id"]), "left_semi")
    return visible.select(*[F.col(c).cast(_stage_schema()[c].dataType) for c in STAGE_COLUMNS])


def _stage_schema():
    from pyspark.sql import types as T

    return T.StructType(
        list(RAW_SCHEMA.fields)
        + [T.StructField("sheet_name", T.StringType()), T.StructField("exported_at", T.TimestampNTZType())]
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
