"""Settling returns against the sales that they take back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.functions.numeric import money_sum
from tallyspark.session import job_folder
from tallyspark.sources.sinks import write_stage

PRODUCT = ["customer_id", "stock_code"]

# Settled and open lines that a task hands on together.
ROWS_AT_ONCE = 10_000


def _take_back(lines: DataFrame, *group: str) -> DataFrame:
    """Let the returns of each ``group`` take units from its latest open sales.

    ``lines`` has positive ``units``.  Returned units that found a sale come out
    with its ``sale_invoice_no`` and price; units of returns and sales that are
    still open come out as they went in.  Tasks read their lines in order and hold
    no more than the open sales of one group.
    """
    schema = to_arrow_schema(lines.schema)
    names = lines.columns

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        open_sales: list[dict] = []
        current = None
        for batch in batches:
            for line in batch.to_pylist():
                own = [line[name] for name in group]
                if own != current:
                    done += open_sales
                    open_sales, current = [], own
                if not line["is_return"]:
                    open_sales.append(line)
                    continue
                # A line without a code is no sale of the same product.
                while line["units"] and open_sales and line["stock_code"] is not None:
                    sale = open_sales[-1]
                    units = min(line["units"], sale["units"])
                    done.append(line | {"units": units, "unit_price": sale["unit_price"], "sale_invoice_no": sale["invoice_no"]})
                    line["units"] -= units
                    sale["units"] -= units
                    if not sale["units"]:
                        open_sales.pop()
                if line["units"]:
                    done.append(line)
            while len(done) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(done[:ROWS_AT_ONCE], schema=schema)
                del done[:ROWS_AT_ONCE]
        yield pa.RecordBatch.from_pylist(done + open_sales, schema=schema)

    # Sales come before returns of the same minute, the sale to take back first comes last.
    order = ["invoice_date", "is_return", "invoice_no", "unit_price"]
    return lines.repartition(*group).sortWithinPartitions(*group, *order).mapInArrow(settle, lines.schema).select(*names)


def settle_returns(sales: DataFrame) -> DataFrame:
    """Which sales each return takes back, with no sold unit credited twice.

    The returns of an account and product are settled in order of time, each
    against the latest units sold by then and not yet taken back.  One row per
    return, product and sale invoice; units without an open sale have no sale
    invoice and no value.  ``sales`` is read twice, so pass a written table.

    What a return finds among later sales does not depend on what was open
    before them.  So returns are settled within their month first, which spreads
    a busy account over many tasks, and only what is still open meets across months.
    """
    returned = F.col("is_return")
    lines = sales.filter((returned & (F.col("quantity") < 0)) | (~returned & (F.col("quantity") > 0))).select(
        *PRODUCT,
        "invoice_month",
        "invoice_date",
        "is_return",
        "invoice_no",
        "unit_price",
        F.abs("quantity").alias("units"),
        F.lit(None).cast("string").alias("sale_invoice_no"),
    )
    # Products that an account never returned need no settling.
    keys = lines.filter(returned).select(*PRODUCT).distinct().toDF("returning_id", "returned_code")
    same = F.col("customer_id").eqNullSafe(F.col("returning_id")) & F.col("stock_code").eqNullSafe(F.col("returned_code"))
    within = _take_back(lines.join(keys, same, "left_semi"), *PRODUCT, "invoice_month")
    within = write_stage(within, job_folder(sales.sparkSession, "settled_months"))
    is_open = F.col("sale_invoice_no").isNull()
    across = _take_back(within.filter(is_open), *PRODUCT)
    value = F.when(F.col("sale_invoice_no").isNotNull(), F.col("units") * F.col("unit_price"))
    return (
        within.filter(~is_open)
        .unionByName(across.filter(returned))
        .groupBy(F.col("invoice_no").alias("return_invoice_no"), *PRODUCT, "sale_invoice_no")
        .agg(F.sum("units").alias("units"), money_sum(value).alias("sale_value"))
    )
