"""Global ranking with a running total, without funnelling rows into one task.

``Window.orderBy`` without a partition key moves every row into a single
partition.  Instead rows are range-partitioned on the ranking value and its
tie-breaker, which cuts the global order into slices of nearly equal size even
where many rows share a value.  The slices are written once, each row with the
number of its slice; rows are then ranked and summed within their slice, and a
table with one row per slice (its count and sum) says where each slice starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import job_folder
from tallyspark.sources.sinks import write_stage


def ordered_slices(df: DataFrame, *order: Column, slices: int | None = None) -> DataFrame:
    """``df``, written once, with the number ``slice`` of each row's part of ``order``."""
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(slices, *order).withColumn("slice", F.spark_partition_id())
    return write_stage(cut, job_folder(spark, "ranking"))


def rank_with_running_total(df: DataFrame, value_col: str, tie_col: str, slices: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based; ``value_col`` descending, then ``tie_col``
    ascending) and ``running_total`` (sum of ``value_col`` over ranks 1..rank).
    ``tie_col`` must be unique per row.
    """
    order = (F.col(value_col).desc(), F.col(tie_col).asc())
    sliced = ordered_slices(df, *order, slices=slices)
    own = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy("slice")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(value_col).alias("total"))
        .select(
            "slice",
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum("total").over(before), F.lit(0)).alias("total_before"),
        )
    )
    # One row per slice.
    placed = sliced.join(F.broadcast(starts), "slice")
    return placed.select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(own))
        .cast("bigint")
        .alias("rank"),
        (F.col("total_before") + F.sum(value_col).over(own)).cast(df.schema[value_col].dataType).alias("running_total"),
    )
