"""What extracts delivered: against the sender's figures, and to past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import line_revenue, to_price
from tallyspark.functions.predicates import is_return_invoice
from tallyspark.operators.cleaning import normalize_lines, tag_removals
from tallyspark.operators.rules import RuleSet
from tallyspark.schema import SOURCE_COLUMNS, SUM_MONEY_TYPE


def extract_reconciliation(lines: DataFrame, extracts: DataFrame, manifests: DataFrame) -> DataFrame:
    """Rows and units that each extract should hold and those that landed.

    The three tables are stacked and grouped once, so an extract that only one
    of them knows, or lines without an extract, have their row too.
    """
    landed = lines.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.sum("quantity").alias("landed_units")
    )
    declared = manifests.groupBy("extract_id").agg(
        F.sum("row_count").alias("declared_rows"),
        F.when(F.count_if(F.col("unit_total").isNull()) == 0, F.sum("unit_total")).alias("declared_units"),
    )
    named = extracts.groupBy("extract_id").agg(F.max("sheet_name").alias("sheet_name"))
    stacked = landed.unionByName(declared, allowMissingColumns=True).unionByName(named, allowMissingColumns=True)
    row_gap = F.col("landed_rows") - F.col("declared_rows")
    unit_gap = F.col("landed_units") - F.col("declared_units")
    return (
        stacked.groupBy("extract_id")
        .agg(
            F.max("sheet_name").alias("sheet_name"),
            F.max("declared_rows").alias("declared_rows"),
            F.coalesce(F.max("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
            F.max("declared_units").alias("declared_units"),
            F.coalesce(F.max("landed_units"), F.lit(0)).cast("bigint").alias("landed_units"),
        )
        .select(
            "extract_id",
            "sheet_name",
            "declared_rows",
            "landed_rows",
            row_gap.alias("row_gap"),
            "declared_units",
            "landed_units",
            unit_gap.alias("unit_gap"),
            (F.coalesce(row_gap == 0, F.lit(False)) & F.coalesce(unit_gap == 0, F.lit(True))).alias("reconciled"),
        )
        .orderBy("extract_id")
    )


def month_restatements(raw: DataFrame, extracts: DataFrame, rules: RuleSet) -> DataFrame:
    """What each extract added to each month, and the month's revenue after it.

    A line counts from the first extract that delivers it; lines of unknown
    extracts are left out.
    """
    arrivals = extracts.groupBy("extract_id").agg(F.min("exported_at").alias("exported_at"))
    arrival = F.struct(F.col("exported_at").isNull().alias("undated"), "exported_at", "extract_id")
    lines = (
        normalize_lines(raw, keep=("extract_id",))
        .join(arrivals, "extract_id")
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.min(arrival).alias("arrival"))
    )
    kept = tag_removals(lines, rules).filter(F.col("rule").isNull())
    revenue = line_revenue("quantity", to_price("unit_price"))
    returned = is_return_invoice("invoice_no")
    so_far = Window.partitionBy("invoice_month").orderBy("arrival")
    return (
        kept.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("invoice_month"), "arrival")
        .agg(
            F.count(F.lit(1)).alias("added_lines"),
            F.coalesce(F.sum(F.when(~returned, revenue)), F.lit(0)).cast(SUM_MONEY_TYPE).alias("added_sales"),
            F.coalesce(F.sum(F.when(returned, revenue)), F.lit(0)).cast(SUM_MONEY_TYPE).alias("added_returns"),
        )
        .select(
            "invoice_month",
            "arrival.extract_id",
            "added_lines",
            "added_sales",
            "added_returns",
            F.sum(F.col("added_sales") + F.col("added_returns")).over(so_far).cast(SUM_MONEY_TYPE).alias("net_to_date"),
        )
    )
