"""Shuffled shards of a corpus in two passes, with built-in functions only.

The shard of a document follows from its id and the number of shards alone
(the shard with the highest seeded hash wins), so one more shard takes documents
from the others and moves none between them.  The first pass scatters the
records of each shard over buckets that fit in memory, by a seeded hash; the
second shuffles each bucket, and the buckets of a shard follow one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# Bytes of text that one bucket holds on average.
BUCKET_BYTES = 8 << 20

# Most tasks that shuffle buckets; beyond it a task shuffles several, one after another.
MAX_TASKS = 10_000


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard (from 0) whose hash with ``key`` is highest."""
    votes = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(n)).alias("vote"), F.lit(n).alias("shard")) for n in range(shards)]
    return (F.greatest(*votes) if shards > 1 else votes[0])["shard"]


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus eight for the id; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 1, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deal ``documents`` (``doc_id``, ``text``) to shards in random order.

    Returns ``doc_id``, ``text``, ``size``, ``shard`` and ``slot``, the record's
    place in its shard without gaps from 0.  The same rows, shard count and seed
    give the same order.  Null texts keep their place; rows with the same id go
    to the same shard; other columns are ignored; no documents give no rows.
    """
    records = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "size", record_size(F.col("text"))
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    place = records.withColumn("shard", shard_of(F.col("doc_id"), shards, seed)).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text", F.lit(seed + 1)), F.lit(buckets)).cast("int")
    )
    # F.shuffle is a Fisher-Yates shuffle that draws by task.  With a number of tasks that
    # follows from the documents, and buckets in order, it draws alike in every session.
    shuffled = (
        place.repartition(min(shards * buckets, MAX_TASKS), "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.array_sort(F.collect_list(F.struct("doc_id", "text", "size"))).alias("records"))
        .sortWithinPartitions("shard", "bucket")
        .withColumn("records", F.shuffle("records", seed))
    )
    before = W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        place.groupBy("shard", "bucket")
        .agg(F.count("*").alias("rows"))
        .select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    )
    return (
        shuffled.join(starts, ["shard", "bucket"])
        .select("shard", "first_slot", F.posexplode("records").alias("place", "record"))
        .select("record.*", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled shards as one folder per shard, each in slot order.

    ``path`` must not exist yet.
    """
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
