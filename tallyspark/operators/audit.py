"""Audit of the cleaning job: control totals, removed lines, rule overlap and
description standardisation.

Everything here is derived from ``cleaning.cleaning_frame`` (one row per
distinct normalised line with its copy count and removal rule), so the audit
needs no extra pass over the raw data beyond the one the cleaning job makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numeric import money_sum, round_ratio
from tallyspark.operators.cleaning import (
    RULE_ORDER,
    description_stats,
    kept_lines,
    line_groups,
    normalize_lines,
    tag_removals,
)
from tallyspark.operators.rules import RuleSet
from tallyspark.schema import SHARE_TYPE, SOURCE_COLUMNS

# Removed copies of one line are emitted in chunks of this many rows, so a
# line repeated millions of times is spread over many tasks.
QUARANTINE_CHUNK = 10_000


def cleaning_audit(frame: DataFrame) -> DataFrame:
    """One row of control totals from a ``cleaning_frame``.

    raw_rows = clean_rows + the four removal counts, by construction: every
    distinct line contributes copies - 1 duplicates and then either one kept
    row or one row removed by its first failing rule.
    """
    kept = F.col("rule").isNull()
    rule = F.col("rule")
    metrics = frame.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count_if(rule == "no_customer").alias("no_customer_id_removed"),
        F.count_if(rule == "non_product").alias("non_product_removed"),
        F.count_if(rule == "bad_price").alias("bad_price_removed"),
        F.countDistinct(F.when(kept & (F.col("descriptions") > 1), F.col("stock_code"))).alias(
            "codes_with_multiple_desc"
        ),
        F.count_if(
            kept & F.col("stock_code").isNotNull() & ~F.col("description").eqNullSafe(F.col("canonical"))
        ).alias("descriptions_standardised"),
        F.count_if(kept & F.col("is_return")).alias("return_lines"),
        F.count_if(kept).alias("clean_rows"),
        F.countDistinct(F.when(kept, F.col("customer_id"))).alias("unique_customers"),
        F.countDistinct(F.when(kept, F.col("stock_code"))).alias("unique_products"),
        F.countDistinct(F.when(kept, F.col("invoice_no"))).alias("unique_invoices"),
        F.countDistinct(F.when(kept, F.col("branch_group"))).alias("branch_groups"),
        money_sum(F.when(kept, F.col("revenue"))).alias("total_revenue"),
        F.to_date(F.min(F.when(kept, F.col("invoice_date")))).alias("date_from"),
        F.to_date(F.max(F.when(kept, F.col("invoice_date")))).alias("date_to"),
    )
    removed = F.col("raw_rows") - F.col("clean_rows")
    return metrics.select(
        *[F.col(c).cast("bigint").alias(c) for c in metrics.columns[:13]],
        "total_revenue",
        "date_from",
        "date_to",
        round_ratio(removed * 100, F.col("raw_rows"), 1, SHARE_TYPE).alias("removed_pct"),
    )


def removed_lines(frame: DataFrame) -> DataFrame:
    """Every removed raw row occurrence with the first rule that removed it.

    ``frame`` holds distinct normalised lines with ``copies`` and ``rule``
    (``cleaning.tagged_lines`` or a ``cleaning_frame``).

    A line with k copies yields k - 1 'duplicate' rows and, when its kept copy
    fails a later rule, one row for that rule.  Both come from one pass over ``frame``.
    Copies are expanded in chunks that are hash-spread over tasks before expansion,
    so a heavily repeated line does not land in one task.
    """
    removals = F.array(
        F.struct(F.lit("duplicate").alias("rule"), (F.col("copies") - 1).alias("n")),
        F.struct(F.col("rule"), F.when(F.col("rule").isNotNull(), 1).otherwise(0).cast("bigint").alias("n")),
    )
    counted = frame.select(*SOURCE_COLUMNS, F.inline(F.filter(removals, lambda one: one["n"] > 0)))
    last = F.floor((F.col("n") - 1) / QUARANTINE_CHUNK).cast("int")
    chunks = counted.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    size = F.least(F.lit(QUARANTINE_CHUNK).cast("bigint"), F.col("n") - F.col("chunk") * QUARANTINE_CHUNK).cast("int")
    return (
        chunks.withColumn("size", size)
        .repartition(F.xxhash64(*SOURCE_COLUMNS, "rule", "chunk"))
        .select(*SOURCE_COLUMNS, F.explode(F.array_repeat("rule", F.col("size"))).alias("rule"))
    )


def rule_overlap(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Per rule: violations in the normalised raw rows, removed earlier, removed here."""
    groups = line_groups(normalize_lines(raw))
    flagged = rules.flag_non_product(groups, "stock_code", "_non_product")
    no_customer = F.col("customer_id").isNull()
    non_product = F.col("_non_product")
    bad_price = ~F.coalesce(F.col("unit_price") > 0, F.lit(False))
    first = (
        F.when(no_customer, F.lit(1)).when(non_product, F.lit(2)).when(bad_price, F.lit(3)).otherwise(F.lit(0))
    )
    copies = F.col("copies")
    agg = flagged.withColumn("first", first).agg(
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("dup_violations"),
        F.coalesce(F.sum(F.when(no_customer, copies)), F.lit(0)).alias("nc_violations"),
        F.count_if(F.col("first") == 1).alias("nc_here"),
        F.coalesce(F.sum(F.when(non_product, copies)), F.lit(0)).alias("np_violations"),
        F.count_if(F.col("first") == 2).alias("np_here"),
        F.coalesce(F.sum(F.when(bad_price, copies)), F.lit(0)).alias("bp_violations"),
        F.count_if(F.col("first") == 3).alias("bp_here"),
    )
    def entry(name: str, step: int, violations: str, here: str) -> F.Column:
        return F.struct(
            F.lit(name).alias("rule"),
            F.lit(step).alias("step"),
            F.col(violations).alias("v"),
            F.col(here).alias("h"),
        )

    columns = {
        "duplicate": ("dup_violations", "dup_violations"),
        "no_customer": ("nc_violations", "nc_here"),
        "non_product": ("np_violations", "np_here"),
        "bad_price": ("bp_violations", "bp_here"),
    }
    stacked = agg.select(
        F.explode(
            F.array(*[entry(rule, step, *columns[rule]) for step, rule in enumerate(RULE_ORDER, start=1)])
        ).alias("r")
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("r.step").cast("int").alias("step"),
        F.col("r.v").cast("bigint").alias("raw_violations"),
        (F.col("r.v") - F.col("r.h")).cast("bigint").alias("removed_earlier"),
        F.col("r.h").cast("bigint").alias("removed_here"),
    ).orderBy("step")


def _kept(raw: DataFrame, rules: RuleSet) -> DataFrame:
    return kept_lines(tag_removals(line_groups(normalize_lines(raw)), rules))


def description_conflicts(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Codes with two or more distinct non-NULL descriptions before standardisation."""
    stats = description_stats(_kept(raw, rules))
    return (
        stats.filter(F.col("stock_code").isNotNull() & (F.col("descriptions") >= 2))
        .select("stock_code", "descriptions", F.col("total_lines").alias("lines"))
        .orderBy("stock_code")
    )


def canonical_descriptions(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """The canonical description of each code with its vote counts."""
    stats = description_stats(_kept(raw, rules)).filter(F.col("stock_code").isNotNull())
    return stats.select(
        "stock_code", F.col("canonical").alias("description"), "lines", "total_lines"
    ).orderBy("stock_code")


def description_changes(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Which descriptions standardisation rewrote to which canonical one, and how often."""
    kept = _kept(raw, rules)
    stats = description_stats(kept)
    lookup = stats.select(F.col("stock_code").alias("_code"), F.col("canonical").alias("new_description"))
    joined = kept.join(lookup, kept["stock_code"] == lookup["_code"], "inner")
    return (
        joined.filter(~F.col("description").eqNullSafe(F.col("new_description")))
        .groupBy("stock_code", F.col("description").alias("old_description"), "new_description")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .orderBy("stock_code", "old_description")
    )

