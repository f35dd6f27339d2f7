"""Writing results: Parquet stages, CSV files and published tables.

Paths are always arguments; nothing here deletes data.  A published table
is written as a new, complete version folder and only then does the catalog
entry switch to it, so readers see either the old or the new version, never
a mix.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.layout import for_lookups

# How CSV files are written and read: an unquoted empty field is NULL and a quoted one
# ("") is empty text, told apart when read by a null marker that no text holds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

DB_USER_ENV = "TALLYSPARK_DB_USER"
DB_PASSWORD_ENV = "TALLYSPARK_DB_PASSWORD"


def laid_out(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str] = ()) -> DataFrame:
    """Range-partition rows on the folder columns, then the clustering columns.

    A partitioned write otherwise has every task write one file into every
    folder it meets, so files multiply as tasks x folders.  Range partitioning
    on (folder columns, clustering columns) gives each task a contiguous slice
    -- one or two folders -- while a large folder is still split over many
    tasks, and sorting inside the task clusters rows for data skipping.
    """
    keys = [*partition_by, *cluster_by]
    if not keys:
        return df
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)


def hashed_layout(df: DataFrame, partition_by: Sequence[str], salt_by: Sequence[str], salts: int = 8) -> DataFrame:
    """Hash-partition rows on the folder columns plus a salt of ``salt_by``.

    Like ``laid_out`` it keeps files per folder few and splits a large folder
    over ``salts`` tasks, but needs no sampling pass, which suits small,
    frequent writes such as streaming micro-batches.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts))
    return df.repartition(partitions, *[F.col(c) for c in partition_by], salt)


def write_stage(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return it read back.

    With ``partition_by``, rows are first laid out with ``laid_out`` so each
    folder gets few, large files.
    """
    out = laid_out(df, partition_by, cluster_by) if partition_by else df
    # The whole stage is replaced, folders without new rows included.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def export_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> str:
    """Write ``df`` as CSV with a header; returns the folder written.

    NULL is an empty field and empty text a quoted one.  Part files in name order keep
    the frame's order.  With ``single_file`` one task writes them all; use it for
    reports whose size is bounded.  ``compression`` (such as "gzip") suits whole tables.
    """
    if single_file:
        # Ids grow in the order of the frame, so the one task can restore it.
        numbered = df.withColumn("_at", F.monotonically_increasing_id())
        df = numbered.repartition(1).sortWithinPartitions("_at").drop("_at")
    df.write.mode("overwrite").options(**CSV_OPTIONS | {"nullValue": ""}).csv(path, compression=compression)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` under a declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def csv_part_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files of a CSV folder, in name order (works on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().toString() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if os.path.basename(n).startswith("part-"))


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    partition_by: Sequence[str] = ("invoice_month",),
    group_by: Sequence[str] = ("branch_group",),
    lookup_by: Sequence[str] = ("customer_id", "stock_code", "invoice_date"),
) -> str:
    """Publish ``df`` under catalog name ``name``, replacing the previous version.

    Layout for lookups: one folder per ``partition_by`` value (month pruning), and
    inside it an order in which a filter on any one of ``group_by`` and ``lookup_by``
    skips most data (``layout.for_lookups``), with a bloom filter on the stock code.
    The layout reads ``df`` several times, so pass a written table.  Returns the new
    version's location.
    """
    spark = df.sparkSession
    version = f"v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    location = os.path.join(root, name, version)
    (
        for_lookups(df, partition_by, group_by, lookup_by)
        .write.mode("error")
        .option("parquet.bloom.filter.enabled#stock_code", "true")
        .partitionBy(*partition_by)
        .parquet(location)
    )
    # A view over the version folder: replacing it is one catalog update, and
    # reads discover the month folders from the path, so month filters prune.
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{location}`")
    return location


def publish_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, connections: int = 8) -> None:
    """Replace a database table over JDBC, with credentials from the environment only.

    Refuses to run unless both ``TALLYSPARK_DB_USER`` and
    ``TALLYSPARK_DB_PASSWORD`` are set.  Rows are inserted in batches of
    ``batch_size`` over at most ``connections`` parallel connections.
    """
    user = os.environ.get(DB_USER_ENV)
    password = os.environ.get(DB_PASSWORD_ENV)
    if not user or not password:
        raise PermissionError(f"set {DB_USER_ENV} and {DB_PASSWORD_ENV} to publish to a database")
    (
        df.coalesce(connections)
        .write.mode("overwrite")
        .format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("user", user)
        .option("password", password)
        .option("batchsize", batch_size)
        .save()
    )


def read_query(spark: SparkSession, sql: str, jdbc_url: str | None = None) -> DataFrame:
    """The result of ``sql`` over the published tables.

    Without ``jdbc_url`` the statement runs in Spark against the catalog (for
    example the ``sales`` view that ``publish_table`` maintains).  With it,
    the statement is sent to the database as a JDBC query, with credentials
    from the environment only.
    """
    if jdbc_url is None:
        return spark.sql(sql)
    user = os.environ.get(DB_USER_ENV)
    password = os.environ.get(DB_PASSWORD_ENV)
    if not user or not password:
        raise PermissionError(f"set {DB_USER_ENV} and {DB_PASSWORD_ENV} to query the database")
    return (
        spark.read.format("jdbc")
        .option("url", jdbc_url)
        .option("query", sql)
        .option("user", user)
        .option("password", password)
        .load()
    )
