"""Connected components of a link table by alternating stars.

Each step links the neighbours of every node to the smallest of them, first the
larger ones, then the smaller ones.  The number of steps grows with the logarithm
of the longest chain, and no step gathers the neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stages import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has the columns ``high`` and ``low`` (long); rows that link an id
    with itself are ignored.  Returns ``id`` and ``component`` for each id that
    is linked with a smaller one; ids that are smallest themselves have no row.
    """
    links = stored(
        links.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()
    )
    before = _signature(links)
    while before[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = (
            both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()
        )
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = stored(smaller.where("high <> low").unionAll(lowest.toDF("high", "low")).distinct())
        now = _signature(links)
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
