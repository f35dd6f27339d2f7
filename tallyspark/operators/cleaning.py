"""Cleaning: raw invoice lines -> the clean ``sales`` table.

Steps, in order:

1. normalise text: strip Unicode white space from the edges of invoice number,
   stock code, description and country; upper-case code and description;
2. keep one row per distinct combination of the eight source columns;
3. drop rows without an account;
4. drop non-product stock codes (exact codes and prefixes of the rule table);
5. keep positive prices;
6. replace each code's description with its most frequent one;
7. derive the return flag, line revenue, month and branch.

Steps 2-5 are computed as one aggregation: the normalised rows are grouped by
all eight columns with a copy count, and each distinct row is tagged with the
first rule that removes it.  The kept rows, the audit counts and the
quarantine of removed rows all come from that one grouped frame.  Lines are dealt
to as many tasks as the table needs before they are grouped, so what a task holds
does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import line_revenue, to_price
from tallyspark.functions.predicates import is_return_invoice
from tallyspark.functions.text import normalize_code, strip_edges
from tallyspark.operators.joins import broadcast_if_small
from tallyspark.operators.rules import RuleSet
from tallyspark.schema import CLEAN_COLUMNS, SOURCE_COLUMNS

# Removal steps in the order they are applied; a removed row is charged to
# the first step that removes it.
RULE_ORDER = ("duplicate", "no_customer", "non_product", "bad_price")

# One task sorts the lines of a stock code with up to so many of them.
MIN_COMMON_LINES = 1_000_000

# Lines that a task groups at once; each takes up to a kilobyte of its memory.
LINES_PER_TASK = 1_000_000


def normalize_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stripped text columns; code and description upper-cased; NaN price as NULL."""
    price = F.col("unit_price")
    return raw.select(
        strip_edges("invoice_no").alias("invoice_no"),
        normalize_code("stock_code").alias("stock_code"),
        normalize_code("description").alias("description"),
        "quantity",
        "invoice_date",
        F.when(~F.isnan(price), price).alias("unit_price"),
        "customer_id",
        strip_edges("country").alias("country"),
        *keep,
    )


def tasks_for(lines: int, spark: SparkSession) -> int:
    """The session's shuffle partitions, or more if ``lines`` would overfill them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-lines // LINES_PER_TASK))


def deal_lines(df: DataFrame, *keys: str, lines: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one task, about ``LINES_PER_TASK`` rows in each at most.

    ``lines`` is the number of rows, if the caller knows it.
    """
    spark = df.sparkSession
    tasks = tasks_for(df.count() if lines is None else lines, spark)
    # Without a number, Spark may merge the partitions of a small table.
    grown = tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if grown else df.repartition(*keys)


def deal_copies(df: DataFrame) -> DataFrame:
    """Rows dealt so that all copies of a line meet in one task."""
    # Not by price: Spark groups 0.0 with -0.0, but deals them apart.
    return deal_lines(df, *(column for column in SOURCE_COLUMNS if column != "unit_price"))


def _grouped(dealt: DataFrame) -> DataFrame:
    return dealt.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def line_groups(norm: DataFrame) -> DataFrame:
    """One row per distinct normalised line with its number of ``copies``."""
    return _grouped(deal_copies(norm))


def tag_removals(groups: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``rule``: the first of no_customer, non_product, bad_price a row fails.

    ``rule`` is NULL for rows that survive.  A NULL or NaN price fails the
    price rule (it is not positive).
    """
    flagged = rules.flag_non_product(groups, "stock_code", "_non_product")
    rule = (
        F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(F.col("_non_product"), F.lit("non_product"))
        .when(~F.coalesce(F.col("unit_price") > 0, F.lit(False)), F.lit("bad_price"))
    )
    return flagged.withColumn("rule", rule).drop("_non_product")


def kept_lines(tagged: DataFrame) -> DataFrame:
    """Rows that pass every removal rule, one per distinct line."""
    return tagged.filter(F.col("rule").isNull()).select(*SOURCE_COLUMNS)


def _surviving(groups: DataFrame, rules: RuleSet) -> DataFrame:
    return kept_lines(tag_removals(groups, rules))


def surviving_lines(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Normalised, de-duplicated rows that pass the removal rules."""
    return _surviving(line_groups(normalize_lines(raw)), rules)


def description_votes(kept: DataFrame) -> DataFrame:
    """Rows per (stock code, description) among kept lines, as column ``n``."""
    return kept.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))


def stats_from_votes(votes: DataFrame) -> DataFrame:
    """Per code: canonical description, its votes, all votes, distinct descriptions."""
    best = F.min(F.when(F.col("description").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("description"))))
    return (
        votes.groupBy("stock_code")
        .agg(
            best.alias("best"),
            F.count("description").alias("descriptions"),
            F.sum("n").alias("total_lines"),
        )
        .select(
            "stock_code",
            F.col("best.description").alias("canonical"),
            F.coalesce(-F.col("best.neg_n"), F.lit(0)).cast("bigint").alias("lines"),
            F.col("total_lines").cast("bigint").alias("total_lines"),
            F.col("descriptions").cast("bigint").alias("descriptions"),
        )
    )


def description_stats(kept: DataFrame) -> DataFrame:
    """Per stock code: canonical description and how the code's lines vote.

    ``canonical`` is the non-NULL description with the most rows, ties going
    to the smallest string; NULL when the code has only NULL descriptions.
    ``lines`` counts rows with the canonical description, ``total_lines`` all
    rows of the code and ``descriptions`` its distinct non-NULL descriptions.
    Both steps are partial aggregations, so a code with a huge share of the
    rows is pre-aggregated on the map side.  Lines without a code form a group
    of their own here; they keep their own description when joined.
    """
    return stats_from_votes(description_votes(kept))


def standardize_descriptions(kept: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace each line's description with its code's canonical description.

    A many-to-one left join on the stock code: the row count never changes.
    The lookup has one row per code; AQE broadcasts it when its measured size
    is under the broadcast threshold and shuffles both sides otherwise (with
    skew splitting for codes that dominate the table).
    """
    lookup = stats.select(F.col("stock_code").alias("_canon_code"), F.col("canonical").alias("_canonical"))
    # A null-safe key lets Catalyst infer no not-null filter for the lookup
    # side, so both sides keep identical plans below the de-duplication and
    # share one exchange.
    joined = kept.join(lookup, kept["stock_code"].eqNullSafe(lookup["_canon_code"]), "left")
    description = F.when(F.col("stock_code").isNull(), F.col("description")).otherwise(F.col("_canonical"))
    return joined.select(*[description.alias(c) if c == "description" else F.col(c) for c in kept.columns])


def enrich(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Derive return flag, decimal price and revenue, month and branch."""
    out = df.select(
        *[c for c in SOURCE_COLUMNS if c != "unit_price"],
        to_price("unit_price").alias("unit_price"),
    )
    out = (
        out.withColumn("is_return", is_return_invoice("invoice_no"))
        .withColumn("revenue", line_revenue("quantity", "unit_price"))
        .withColumn("invoice_month", F.date_format("invoice_date", "yyyy-MM"))
    )
    out = rules.assign_branch(out, "country", "customer_id")
    return out.select(*CLEAN_COLUMNS)


def tagged_lines(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Distinct normalised lines with ``copies`` and their removal ``rule``."""
    return tag_removals(line_groups(normalize_lines(raw)), rules)


def cleaning_frame(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Every distinct normalised line with what cleaning decides about it.

    Columns: the eight source columns, ``copies``, ``rule`` (NULL when kept),
    ``canonical`` (the code's canonical description), ``descriptions`` (the
    code's distinct non-NULL descriptions among kept lines) and the derived
    clean columns, filled for kept lines only.  The clean table, the audit
    totals and the quarantine of removed lines are all projections of this one
    frame, so a job can materialise it once and derive everything from it.
    """
    return cleaning_frame_from_tagged(tagged_lines(raw, rules), rules)


def cleaning_frame_from_tagged(tagged: DataFrame, rules: RuleSet, written: bool = False) -> DataFrame:
    """``cleaning_frame`` from already tagged distinct lines.

    If they are ``written``, the codes are counted first, and unless there are very many,
    their descriptions go to the lines instead of the lines through another shuffle.
    """
    # The kept-line filter also mentions ``copies``, an aggregate result, so
    # Catalyst keeps it above the de-duplication: both uses of ``tagged`` then
    # share one de-duplication exchange instead of computing it twice.
    kept = tagged.filter(F.col("rule").isNull() | (F.col("copies") < 1)).select(*SOURCE_COLUMNS)
    stats = description_stats(kept)
    lookup = stats.select(
        F.col("stock_code").alias("_canon_code"),
        F.col("canonical"),
        F.col("descriptions"),
    )
    if written:
        lookup = broadcast_if_small(lookup)
    joined = tagged.join(lookup, tagged["stock_code"].eqNullSafe(lookup["_canon_code"]), "left").drop("_canon_code")
    kept = F.col("rule").isNull()
    new_description = F.when(F.col("stock_code").isNull(), F.col("description")).otherwise(F.col("canonical"))
    price = F.when(kept, to_price("unit_price"))
    out = (
        joined.withColumn("clean_description", F.when(kept, new_description))
        .withColumn("clean_price", price)
        .withColumn("is_return", F.when(kept, is_return_invoice("invoice_no")))
        .withColumn("revenue", F.when(kept, line_revenue("quantity", price)))
        .withColumn("invoice_month", F.when(kept, F.date_format("invoice_date", "yyyy-MM")))
    )
    return rules.assign_branch(out, "country", "customer_id")


def clean_rows(frame: DataFrame) -> DataFrame:
    """The clean sales table from a ``cleaning_frame``."""
    renamed = {"description": F.col("clean_description"), "unit_price": F.col("clean_price")}
    return frame.filter(F.col("rule").isNull()).select(
        *[renamed.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS]
    )


def common_codes(norm: DataFrame, lines: int | None = None) -> list[str | None]:
    """Stock codes with too many lines for one task, at most one for every two partitions.

    A code is common when it has more than ``MIN_COMMON_LINES`` lines and more than
    twice the ``lines`` of an even partition.  Only the code column is read.
    """
    lines = norm.count() if lines is None else lines
    limit = max(MIN_COMMON_LINES, 2 * lines // tasks_for(lines, norm.sparkSession))
    if lines <= limit:
        return []
    counts = norm.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
    return [row.stock_code for row in counts.where(F.col("lines") > limit).collect()]


def clean_transactions(raw: DataFrame, rules: RuleSet, standardize: bool = True) -> DataFrame:
    """The clean sales table (13 columns) from raw invoice lines.

    Lines are dealt to tasks by stock code.  Copies of a line have the same code, and a
    code's description is decided by its own lines, so this one shuffle serves both, and
    reports per product need no other.  Codes too common for one task take another way:
    their lines are dealt by all columns, and look their description up.

    With ``standardize=False`` the description replacement is skipped; reports
    that never read the description use this to avoid sorting lines by code.
    """
    if not standardize:
        return enrich(surviving_lines(raw, rules), rules)
    norm = normalize_lines(raw)
    lines = norm.count()
    common = common_codes(norm, lines)
    code = F.col("stock_code")
    is_common = F.coalesce(code.isin([c for c in common if c is not None]), F.lit(None in common))
    dealt = norm.where(~is_common) if common else norm
    kept = _surviving(_grouped(deal_lines(dealt, "stock_code", lines=lines)), rules)
    canonical = F.mode("description", True).over(Window.partitionBy("stock_code"))
    kept = kept.withColumn("description", F.when(code.isNull(), F.col("description")).otherwise(canonical))
    if common:
        spread = _surviving(line_groups(norm.where(is_common)), rules)
        kept = kept.unionByName(standardize_descriptions(spread, description_stats(spread)))
    return enrich(kept, rules)
