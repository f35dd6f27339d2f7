"""Structured Streaming over landed extract files.

Extracts land as Parquet files in a folder, in the order they are delivered.
``run_extract_stream`` reads that folder as a file stream and, for each
micro-batch:

1. normalises the batch's lines and keeps, per distinct line, its earliest
   arrival (the extract delivered first; unknown extracts count as last);
2. drops lines already seen in earlier batches (grouped with those of the
   line store, pruned to the months the batch touches) -- no line is ever
   dropped for being late, whatever its invoice date;
3. appends the new lines, with their cleaning decision and derived values,
   to the line store under ``batch=<id>``;
4. recomputes the monthly trend of the months, and the daily sales of the
   days, that received new clean lines, and raises return-risk alerts for the
   account/branch-group pairs that did.

Every write of batch N goes to folders owned by batch N (or to the month/day
partitions it recomputes from the store), so when Spark replays a batch after
a failure it overwrites exactly what the interrupted attempt wrote.  Source
progress lives in the query's checkpoint folder, so a restarted stream
resumes after the last completed batch and never counts a line twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.config import ReturnRiskParams
from tallyspark.functions.months import in_months, months_in
from tallyspark.functions.numeric import dec_lit, line_revenue, money_sum, to_price
from tallyspark.functions.predicates import is_return_invoice
from tallyspark.operators import reports
from tallyspark.operators.cleaning import deal_copies, normalize_lines, tag_removals
from tallyspark.operators.joins import broadcast_if_small
from tallyspark.operators.rules import RuleSet
from tallyspark.schema import LINE_MONEY_TYPE, PRICE_TYPE, RAW_SCHEMA, SOURCE_COLUMNS
from tallyspark.sources.ingest import _exists

LINE_STORE_SCHEMA = T.StructType(
    [f for f in RAW_SCHEMA.fields if f.name in SOURCE_COLUMNS]
    + [
        T.StructField("first_extract_id", T.LongType()),
        T.StructField("arrival_unknown", T.BooleanType()),
        T.StructField("arrival_at", T.TimestampNTZType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("is_return", T.BooleanType()),
        T.StructField("revenue", LINE_MONEY_TYPE),
        T.StructField("branch_group", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("batch", T.LongType()),
        T.StructField("invoice_month", T.StringType()),
    ]
)

TREND_SCHEMA = T.StructType(
    [
        T.StructField("branch_group", T.StringType()),
        T.StructField("sales", T.DecimalType(28, 2)),
        T.StructField("returns", T.DecimalType(28, 2)),
        T.StructField("active_customers", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("invoice_month", T.StringType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("branch_group", T.StringType()),
        T.StructField("sales", T.DecimalType(28, 2)),
        T.StructField("returns", T.DecimalType(28, 2)),
        T.StructField("orders", T.LongType()),
        T.StructField("sale_date", T.DateType()),
    ]
)

PAIR_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("branch_group", T.StringType()),
        T.StructField("gross", T.DecimalType(28, 2)),
        T.StructField("ret", T.DecimalType(28, 2)),
        T.StructField("orders", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)

PAIR_INVOICES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("branch_group", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("branch_group", T.StringType()),
        T.StructField("alert_extract_id", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw lines under the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _store(spark: SparkSession, state_dir: str, name: str, schema: T.StructType) -> DataFrame:
    path = os.path.join(state_dir, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def on_days_of(added: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``lines`` of all days that ``added`` ones fall on.

    The days are bounded by the calendar, so they go to the lines, which are not shuffled.
    """
    days = F.broadcast(added.select(F.col("sale_date").alias("day")).distinct())
    return lines.join(days, lines["sale_date"].eqNullSafe(days["day"]), "left_semi")


class _BatchHandler:
    """The per-batch work of ``run_extract_stream``."""

    def __init__(
        self, extracts: DataFrame, rules: RuleSet, state_dir: str, risk: ReturnRiskParams, outputs: frozenset[str]
    ):
        # The extracts table (one row per delivered sheet) is size-checked
        # once, not in every batch.
        self.extract_info = broadcast_if_small(
            extracts.select("extract_id", "exported_at").dropDuplicates(["extract_id"])
        )
        self.rules = rules
        self.state_dir = state_dir
        self.risk = risk
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_lines = self._new_lines(batch, batch_id)
        _overwrite_partitions(new_lines, os.path.join(self.state_dir, "lines"), "batch", "invoice_month")
        store = _store(spark, self.state_dir, "lines", LINE_STORE_SCHEMA).filter(F.col("batch") <= batch_id)
        added = store.filter((F.col("batch") == batch_id) & F.col("kept"))
        months = months_in(added)
        kept = store.filter(F.col("kept"))
        if not months:
            return
        if "trend" in self.outputs:
            trend = self._trend(kept.filter(in_months(months)))
            _overwrite_partitions(trend, os.path.join(self.state_dir, "trend"), "invoice_month")
        if "daily" in self.outputs:
            daily = self._daily(on_days_of(added, kept.filter(in_months(months))))
            _overwrite_partitions(daily, os.path.join(self.state_dir, "daily"), "sale_date")
        if "alerts" in self.outputs:
            self._alerts(spark, added, batch_id)

    def _new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        arrivals = normalize_lines(
            batch.join(self.extract_info, "extract_id", "left"), keep=("extract_id", "exported_at")
        )
        arrival = F.struct(
            F.col("exported_at").isNull().alias("unknown"),
            F.col("exported_at").alias("at"),
            F.col("extract_id").alias("id"),
        )
        month = F.date_format("invoice_date", "yyyy-MM").alias("invoice_month")
        # Reads the dates alone; the lines are grouped once, when they are written.
        months = months_in(batch.select(month))
        seen = _store(spark, self.state_dir, "lines", LINE_STORE_SCHEMA).filter(
            (F.col("batch") < batch_id) & in_months(months)
        )
        # Old and new lines are dealt and grouped together, so that each is shuffled once,
        # and written by the task that groups it.
        arrived = arrivals.select(*SOURCE_COLUMNS, arrival.alias("arrival"), F.lit(False).alias("seen"))
        arrival_type = arrived.schema["arrival"].dataType
        before = seen.select(*SOURCE_COLUMNS, F.lit(None).cast(arrival_type).alias("arrival"), F.lit(True).alias("seen"))
        fresh = (
            deal_copies(arrived.unionByName(before))
            .groupBy(*SOURCE_COLUMNS)
            .agg(F.min("arrival").alias("first"), F.bool_or("seen").alias("seen"))
            .where(~F.col("seen"))
            .select(*SOURCE_COLUMNS, "first", month)
        )
        tagged = tag_removals(fresh, self.rules)
        kept = F.col("rule").isNull()
        price = F.when(kept, to_price("unit_price")).cast(PRICE_TYPE)
        enriched = self.rules.assign_branch(tagged, "country", "customer_id")
        return enriched.select(
            *SOURCE_COLUMNS,
            F.col("first.id").alias("first_extract_id"),
            F.col("first.unknown").alias("arrival_unknown"),
            F.col("first.at").alias("arrival_at"),
            kept.alias("kept"),
            F.when(kept, is_return_invoice("invoice_no")).alias("is_return"),
            F.when(kept, line_revenue("quantity", price)).alias("revenue"),
            F.when(kept, F.col("branch_group")).alias("branch_group"),
            F.to_date("invoice_date").alias("sale_date"),
            F.lit(batch_id).cast("bigint").alias("batch"),
            "invoice_month",
        )

    @staticmethod
    def _trend(kept: DataFrame) -> DataFrame:
        return kept.groupBy("invoice_month", "branch_group").agg(
            reports.sales_sum().alias("sales"),
            reports.returns_abs().alias("returns"),
            F.countDistinct("customer_id").alias("active_customers"),
            F.countDistinct("invoice_no").alias("orders"),
        ).select("branch_group", "sales", "returns", "active_customers", "orders", "invoice_month")

    @staticmethod
    def _daily(kept: DataFrame) -> DataFrame:
        return kept.groupBy("sale_date", "branch_group").agg(
            reports.sales_sum().alias("sales"),
            reports.returns_abs().alias("returns"),
            F.countDistinct("invoice_no").alias("orders"),
        ).select("branch_group", "sales", "returns", "orders", "sale_date")

    def _alerts(self, spark: SparkSession, added: DataFrame, batch_id: int) -> None:
        """Alert pairs that first meet the return-risk thresholds in this batch.

        Each batch keeps what it changed per (account, branch group) and the
        invoices that it counted as orders.  So a batch writes only the accounts
        it touches, and reads what earlier batches changed for these, never the
        whole line store.  Within the batch, the pair's new lines are summed per
        arrival extract and accumulated in arrival order after the previous
        totals (a window over at most one row per extract); an invoice counts
        as an order from the first extract that delivered one of its sale
        lines.  The first extract after which all thresholds hold is the
        alert's extract.
        """
        p = self.risk
        pair = ["customer_id", "branch_group"]
        order_key = F.struct("arrival_unknown", "arrival_at", "first_extract_id")
        counted = _store(spark, self.state_dir, "pair_invoices", PAIR_INVOICES_SCHEMA).filter(F.col("batch") < batch_id)
        new_invoices = (
            added.filter(~F.col("is_return"))
            .groupBy(*pair, "invoice_no")
            .agg(F.min(order_key).alias("k"))
            .join(counted.select(*pair, "invoice_no"), pair + ["invoice_no"], "left_anti")
        )
        money = added.select(
            *pair,
            order_key.alias("k"),
            F.when(~F.col("is_return"), F.col("revenue")).alias("gross"),
            F.when(F.col("is_return"), F.col("revenue")).alias("ret"),
            F.lit(0).cast("bigint").alias("new_orders"),
        )
        orders = new_invoices.select(
            *pair,
            "k",
            F.lit(None).cast("decimal(18,2)").alias("gross"),
            F.lit(None).cast("decimal(18,2)").alias("ret"),
            F.lit(1).cast("bigint").alias("new_orders"),
        )
        steps = (
            money.unionByName(orders)
            .groupBy(*pair, "k")
            .agg(
                money_sum("gross").alias("gross"),
                money_sum("ret").alias("ret"),
                F.sum("new_orders").cast("bigint").alias("new_orders"),
            )
            .withColumn("seq", F.lit(1))
        )
        touched = steps.select(*pair).distinct()
        base = (
            _store(spark, self.state_dir, "pair_changes", PAIR_CHANGES_SCHEMA)
            .filter(F.col("batch") < batch_id)
            .join(touched, pair, "left_semi")
            .groupBy(*pair)
            .agg(
                money_sum("gross").alias("gross"),
                money_sum("ret").alias("ret"),
                F.sum("orders").cast("bigint").alias("new_orders"),
            )
            .withColumn("k", F.lit(None).cast(steps.schema["k"].dataType))
            .withColumn("seq", F.lit(0))
        )
        w = Window.partitionBy(*pair).orderBy("seq", "k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        zero = F.lit(0).cast("decimal(28,2)")
        cum = base.unionByName(steps).select(
            *pair,
            "k",
            "seq",
            F.sum(F.coalesce("gross", zero)).over(w).alias("gross"),
            F.abs(F.sum(F.coalesce("ret", zero)).over(w)).alias("returns"),
            F.sum(F.coalesce("new_orders", F.lit(0))).over(w).alias("orders"),
        )
        qualifies = (
            (F.col("seq") == 1)
            & (F.col("gross") > dec_lit(p.min_sales))
            & (F.col("orders") >= p.min_orders)
            & (F.col("returns") > F.col("gross") * dec_lit(p.min_rate))
        )
        alerted = _store(spark, self.state_dir, "alerts", ALERT_SCHEMA).filter(F.col("batch") < batch_id)
        alerts = (
            cum.filter(qualifies)
            .groupBy(*pair)
            .agg(F.min("k").alias("k"))
            .join(alerted.select(*pair), pair, "left_anti")
            .select(
                *pair,
                F.col("k.first_extract_id").alias("alert_extract_id"),
                F.lit(batch_id).cast("bigint").alias("batch"),
            )
        )
        _overwrite_partitions(alerts, os.path.join(self.state_dir, "alerts"), "batch")
        changes = steps.groupBy(*pair).agg(
            money_sum("gross").alias("gross"),
            money_sum("ret").alias("ret"),
            F.sum("new_orders").cast("bigint").alias("orders"),
        )
        _overwrite_partitions(
            changes.withColumn("batch", F.lit(batch_id).cast("bigint")),
            os.path.join(self.state_dir, "pair_changes"),
            "batch",
        )
        _overwrite_partitions(
            new_invoices.select(*pair, "invoice_no", F.lit(batch_id).cast("bigint").alias("batch")),
            os.path.join(self.state_dir, "pair_invoices"),
            "batch",
        )


def run_extract_stream(
    stream: DataFrame,
    extracts: DataFrame,
    rules: RuleSet,
    state_dir: str,
    risk: ReturnRiskParams = ReturnRiskParams(),
    available_now: bool = True,
    outputs: tuple[str, ...] = ("trend", "daily", "alerts"),
):
    """Start the stream; with ``available_now`` it drains what has landed and stops.

    The line store is always maintained; ``outputs`` chooses which results
    are kept current as well ("trend", "daily", "alerts").  Returns the
    StreamingQuery (already finished when ``available_now``).
    """
    handler = _BatchHandler(extracts, rules, state_dir, risk, frozenset(outputs))
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def distinct_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each distinct normalised line once, with the extract that delivered it first."""
    return _store(spark, state_dir, "lines", LINE_STORE_SCHEMA).select(*SOURCE_COLUMNS, "first_extract_id")


def monthly_trend(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly branch-group trend maintained by the stream."""
    return (
        _store(spark, state_dir, "trend", TREND_SCHEMA)
        .select("invoice_month", "branch_group", "sales", "returns", "active_customers", "orders")
        .orderBy(F.col("invoice_month"), F.col("sales").desc_nulls_first(), F.col("branch_group"))
    )


def daily_branch_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily sales, returns and invoices per branch group maintained by the stream."""
    return (
        _store(spark, state_dir, "daily", DAILY_SCHEMA)
        .select("sale_date", "branch_group", "sales", "returns", "orders")
        .orderBy("sale_date", "branch_group")
    )


def return_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per alerted account/branch-group pair with the extract that raised it."""
    return (
        _store(spark, state_dir, "alerts", ALERT_SCHEMA)
        .select("customer_id", "branch_group", "alert_extract_id")
        .orderBy("customer_id", "branch_group")
    )
