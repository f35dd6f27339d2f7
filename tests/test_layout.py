"""The order of the published table lets every lookup skip most files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.sources.layout import curve_position, for_lookups, sort_number

LOOKUPS = ["customer_id", "stock_code", "invoice_date"]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Made-up sales of one month with a very frequent account, in files of 1,000 rows."""
    path = str(tmp_path_factory.mktemp("layout") / "sales")
    account = F.when(F.rand(1) < 0.1, 10764).otherwise((12000 + F.rand(2) * 5000).cast("long"))
    sales = spark.range(400_000).select(
        F.when(F.col("id") % 1000 > 0, account).alias("customer_id"),
        F.format_string("%05d", (10000 + F.rand(3) * 4000).cast("int")).alias("stock_code"),
        F.expr("timestamp_ntz'2010-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, cast(rand(4) * 2592000 as int))").alias(
            "invoice_date"
        ),
        F.element_at(F.array(*map(F.lit, ["DACH", "France", "UK North", "UK South"])), (1 + F.rand(5) * 4).cast("int")).alias(
            "branch_group"
        ),
    )
    laid = for_lookups(sales, [], ["branch_group"], LOOKUPS)
    laid.write.option("maxRecordsPerFile", 1000).parquet(path)
    written = spark.read.parquet(path)
    assert written.count() == 400_000
    return path, written


@pytest.mark.parametrize("column", [*LOOKUPS, "branch_group"])
def test_a_filter_on_one_column_skips_most_files(files, column):
    path, written = files
    value = written.where(f"{column} is not null").orderBy(F.xxhash64(*LOOKUPS)).first()[column]
    groups = []
    for one in pq.ParquetDataset(path).fragments:
        meta = one.metadata
        for number in range(meta.num_row_groups):
            place = meta.schema.to_arrow_schema().get_field_index(column)
            groups.append(meta.row_group(number).column(place).statistics)
    assert len(groups) >= 400
    held = [own for own in groups if own.has_min_max and own.min <= value <= own.max]
    assert 0 < len(held) < 0.5 * len(groups)


def test_sort_numbers_keep_the_order_of_texts(spark):
    texts = ["", "1", "10", "10001", "10001A", "10002", "85123A", "POST", "é"]
    frame = spark.createDataFrame([(text,) for text in texts], "stock_code string")
    ordered = frame.orderBy(sort_number(frame, "stock_code")).collect()
    assert [row.stock_code for row in ordered] == texts


def test_positions_interleave_the_ranges_without_a_loop_for_each_row(spark):
    frame = spark.range(64).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), (63 - F.col("id")).alias("b"))
    placed = frame.withColumn("at", curve_position(frame, ["a", "b"], bits=2))
    assert "lambda" not in placed._jdf.queryExecution().toString()
    rows = placed.collect()
    ends = {name: frame.agg(F.percentile_approx(name, [0.25, 0.5, 0.75])).first()[0] for name in ("a", "b")}
    for row in rows:
        a, b = (sum(end <= (row[name] or 0) for end in ends[name]) for name in ("a", "b"))
        assert row["at"] == (a & 1) << 1 | (a >> 1) << 3 | (b & 1) | (b >> 1) << 2
