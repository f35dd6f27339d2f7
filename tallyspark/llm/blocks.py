"""Comparing all members of a group with each other in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal the members of each ``group`` so that any two meet in one ``meeting``.

    A group of up to ``block_rows`` members meets as a whole.  A larger one is
    split into blocks by a hash of ``member``, and each pair of blocks meets, so
    a meeting holds about two blocks whatever the size of the group.  Adds
    ``block``, ``blocks``, ``first_block`` and ``last_block``; the last two and
    ``group`` name the meeting.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("blocks"))
    dealt = members.join(sizes, group).withColumn(
        "block", F.pmod(F.xxhash64(member, F.lit(7)), F.col("blocks")).cast("int")
    )
    return (
        dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("last_block", F.greatest("block", "partner"))
        .drop("partner")
    )
