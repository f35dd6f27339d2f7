"""Data-quality profiles of the raw invoice lines, before any cleaning.

Values are profiled as delivered: no trimming or case change.  Profiles that
need duplicate counts first collapse identical lines with a partial
aggregation, then compute every other measure from that grouped frame in the
same aggregate, so the raw table is scanned once per profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import MERCHANDISE_CODE_PATTERN, RETURN_PREFIX
from tallyspark.functions.numeric import round_ratio
from tallyspark.functions.text import strip_edges
from tallyspark.operators.cleaning import deal_copies
from tallyspark.operators.joins import broadcast_if_small
from tallyspark.operators.rules import RuleSet
from tallyspark.schema import SHARE_TYPE, SOURCE_COLUMNS

# Sketch size of the distinct-count profile: 2^14 retained hashes, exact below
# that many distinct values and about 1% relative error above.
THETA_LG_NOM_ENTRIES = 14


def _sum_copies(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint")


def profile_raw(raw: DataFrame) -> DataFrame:
    """One row: rows, duplicates, signs, cancellations, distinct values, date range."""
    groups = raw.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    q = F.col("quantity")
    p = F.col("unit_price")
    agg = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        _sum_copies(q < 0).alias("negative_quantity_rows"),
        _sum_copies(q == 0).alias("zero_quantity_rows"),
        F.min(q).alias("min_quantity"),
        F.max(q).alias("max_quantity"),
        _sum_copies(p < 0).alias("negative_price_rows"),
        _sum_copies(p == 0).alias("zero_price_rows"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        _sum_copies(F.col("invoice_no").startswith(RETURN_PREFIX)).alias("cancellation_lines"),
        F.countDistinct("invoice_no").alias("distinct_invoices"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        _sum_copies(F.col("customer_id").isNull()).alias("no_customer_rows"),
        F.countDistinct("stock_code").alias("distinct_stock_codes"),
        F.countDistinct("description").alias("distinct_descriptions"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )
    pct = round_ratio(F.col("duplicate_rows") * 100, F.col("total_rows"), 1, SHARE_TYPE)
    cols = [c for c in agg.columns]
    out = agg.withColumn("duplicate_pct", pct)
    order = cols[:2] + ["duplicate_pct"] + cols[2:]
    return out.select(*[F.col(c).cast("bigint").alias(c) if c.startswith("distinct_") else F.col(c) for c in order])


def missing_values_profile(raw: DataFrame) -> DataFrame:
    """Null count and share of rows for each source column holding NULLs."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in SOURCE_COLUMNS],
    )
    stacked = agg.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in SOURCE_COLUMNS])
        ).alias("e"),
    )
    return (
        stacked.select("_rows", "e.column_name", "e.null_rows")
        .filter(F.col("null_rows") > 0)
        .select(
            "column_name",
            F.col("null_rows").cast("bigint").alias("null_rows"),
            round_ratio(F.col("null_rows") * 100, F.col("_rows"), 1, SHARE_TYPE).alias("null_pct"),
        )
    )


def _top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k rows with most ``lines``, ties by ``key`` ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition
    keeps k rows), so only k rows per partition reach the final merge.
    """
    top = counts.orderBy(F.col("lines").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def top_nonconforming_codes(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent raw codes that do not start with five ASCII digits."""
    code = F.col("stock_code")
    counts = (
        raw.filter(code.isNotNull() & ~code.rlike(MERCHANDISE_CODE_PATTERN))
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    return _top_k(counts, "stock_code", k)


def top_countries(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent raw country values."""
    counts = (
        raw.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    return _top_k(counts, "country", k)


def return_encoding_check(raw: DataFrame) -> DataFrame:
    """Line counts by cancellation prefix x negative quantity."""
    return (
        raw.select(
            F.coalesce(F.col("invoice_no").startswith(RETURN_PREFIX), F.lit(False)).alias("is_cancellation"),
            F.coalesce(F.col("quantity") < 0, F.lit(False)).alias("negative_quantity"),
        )
        .groupBy("is_cancellation", "negative_quantity")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .orderBy("is_cancellation", "negative_quantity")
    )


def duplicate_line_groups(raw: DataFrame) -> DataFrame:
    """Groups of identical raw lines, with copy counts and the extracts they came in."""
    return (
        raw.groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.countDistinct("extract_id").cast("bigint").alias("extracts"),
        )
        .filter(F.col("copies") >= 2)
    )


def cross_extract_duplicates(raw: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per extract: rows already delivered by an extract exported earlier.

    Lines are first collapsed per (line, extract); a line then has at most one
    row per extract, so the window over a line's extracts is bounded by the
    number of extracts however often the line repeats.  Lines are dealt once for
    both, to as many tasks as the table needs.
    """
    ex = extracts.select("extract_id", "sheet_name", "exported_at")
    per_line = (
        deal_copies(raw)
        .join(broadcast_if_small(ex), "extract_id", "inner")
        .groupBy(*SOURCE_COLUMNS, "extract_id", "sheet_name", "exported_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first_seen = F.min("exported_at").over(Window.partitionBy(*SOURCE_COLUMNS))
    flagged = per_line.withColumn("resent", F.col("exported_at") > first_seen)
    per_extract = flagged.groupBy("extract_id", "sheet_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("resent"), F.col("n"))), F.lit(0)).cast("bigint").alias("resent_rows"),
    )
    return per_extract.withColumn(
        "resent_pct", round_ratio(F.col("resent_rows") * 100, F.col("rows"), 1, SHARE_TYPE)
    ).orderBy("extract_id")


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def late_arriving_lines(raw: DataFrame, extracts: DataFrame) -> DataFrame:
    """Lines dated before the period of the extract that delivered them."""
    ex = extracts.select("extract_id", "period_start")
    late = raw.select("extract_id", "invoice_date").join(ex, "extract_id", "inner").filter(
        F.col("invoice_date") < F.col("period_start")
    )
    return (
        late.groupBy(
            "extract_id",
            F.date_format("invoice_date", "yyyy-MM").alias("invoice_month"),
            (_month_index(F.col("period_start")) - _month_index(F.col("invoice_date"))).cast("int").alias("months_late"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("late_rows"))
        .select("extract_id", "invoice_month", "late_rows", "months_late")
        .orderBy("extract_id", "invoice_month")
    )


def _distinct_with_null(col: str) -> Column:
    """Distinct values where NULL counts as one value of its own."""
    return F.countDistinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def inconsistent_invoices(raw: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, time or country."""
    lines = raw.select(
        strip_edges("invoice_no").alias("invoice_no"),
        "customer_id",
        "invoice_date",
        strip_edges("country").alias("country"),
    ).filter(F.col("invoice_no").isNotNull())
    per_invoice = lines.groupBy("invoice_no").agg(
        _distinct_with_null("customer_id").cast("bigint").alias("customers"),
        _distinct_with_null("invoice_date").cast("bigint").alias("timestamps"),
        _distinct_with_null("country").cast("bigint").alias("countries"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    return per_invoice.filter(
        (F.col("customers") > 1) | (F.col("timestamps") > 1) | (F.col("countries") > 1)
    ).orderBy("invoice_no")


def unmapped_countries(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Stripped country values that no branch rule maps (exact, case-sensitive)."""
    lines = raw.select(strip_edges("country").alias("country"), "customer_id").filter(F.col("country").isNotNull())
    return (
        lines.filter(~F.col("country").isin(list(rules.country_branch)))
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.countDistinct("customer_id").cast("bigint").alias("customers"),
        )
        .orderBy(F.col("lines").desc(), "country")
    )


def approx_cardinality_profile(raw: DataFrame, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> DataFrame:
    """Approximate distinct non-NULL values per source column, in one pass.

    Uses mergeable theta sketches: each task builds a bounded sketch and only
    sketches are shuffled, so the cost is one scan at any scale.  The sketch
    is exact while a column has fewer distinct values than its capacity.
    """

    def sketchable(c: str) -> Column:
        # Sketches take numbers and strings; a zone-free timestamp keeps its
        # distinctness exactly as text.
        dtype = dict(raw.dtypes)[c]
        if dtype.startswith("timestamp"):
            return F.col(c).cast("string")
        # Sketches skip empty text, so every text gets the same first letter.
        return F.concat(F.lit("t"), F.col(c)) if dtype == "string" else F.col(c)

    agg = raw.agg(
        *[
            F.theta_sketch_estimate(F.theta_sketch_agg(sketchable(c), lg_nom_entries)).alias(c)
            for c in SOURCE_COLUMNS
        ]
    )
    stacked = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct"))
                    for c in SOURCE_COLUMNS
                ]
            )
        ).alias("e")
    )
    return stacked.select("e.column_name", "e.approx_distinct")


def profile_overview(raw: DataFrame) -> DataFrame:
    """Row count and the declared type of each raw column, one row per column."""
    fields = raw.schema.fields
    info = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = raw.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select(F.explode(info).alias("c"), "rows").select(
        F.col("c.position").cast("int").alias("position"),
        "c.column_name",
        "c.data_type",
        "rows",
        F.lit(len(fields)).cast("int").alias("columns"),
    )
