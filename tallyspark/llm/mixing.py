"""Mixing sources of documents to target weights by whole documents.

Sizes are counted exactly: per source, how many documents have each size.  From
those counts (at most about sqrt(2 x size of the source) of them) a task per
source works out how many documents of each size to take once more than the
rest, so that their sizes add up to the target: a proportional share of each
size first, then dynamic programming over the budget that remains.  Which
documents of a size are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tallyspark.llm.stages import stored
from tallyspark.llm.words import word_count

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2

# The documents of one size and source are chosen from in this many parts.
PARTS = 256

# Budget that the dynamic programme fills; a larger rest is first cut down.
EXACT_BUDGET = 1 << 16


def source_targets(
    totals: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Add ``target`` to one row per source with its total size (``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``mix_share`` of the total size.  No target exceeds ``max_repeats`` times
    its source; the excess goes to the others by weight.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
    weighed = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    # By how soon a rising level of words per weight meets a source's bound; the
    # level is right from the first source on that does not reach its bound.
    by_level = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    spent = F.coalesce(F.sum("most").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * min(float(mix_share), float(max_repeats))
    levels = weighed.withColumn("level", (budget - spent) / open_weight)
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def choose_counts(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size add up to ``budget``, or just below it."""
    total = sum(size * count for size, count in zip(sizes, counts, strict=True))
    if budget >= total:
        return list(counts)
    taken = [count * budget // total for count in counts]
    rest = budget - sum(size * count for size, count in zip(sizes, taken, strict=True))
    order = sorted((n for n in range(len(sizes)) if sizes[n] > 0), key=lambda n: -sizes[n])
    for n in order:
        if rest > EXACT_BUDGET:
            more = min(counts[n] - taken[n], (rest - EXACT_BUDGET // 2) // sizes[n])
            taken[n] += more
            rest -= more * sizes[n]
    # Bit s of ``reached`` says that the items so far can add up to s.
    reached, mask, steps = 1, (1 << (rest + 1)) - 1, []
    for n in order:
        left, lot = min(counts[n] - taken[n], rest // sizes[n]), 1
        while left and not reached >> rest & 1:
            lot = min(lot, left)
            steps.append((n, lot, reached))
            reached |= (reached << (sizes[n] * lot)) & mask
            left, lot = left - lot, lot * 2
    at = reached.bit_length() - 1
    for n, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[n] += lot
            at -= lot * sizes[n]
    return taken


def _extra_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Per size of one source: documents to take once more than the others."""
    rows = rows.sort_values("size", ignore_index=True)
    source_size, target = int(rows["source_size"][0]), float(rows["target"][0])
    repeats = int(target // source_size) if source_size else 0
    extra = choose_counts(rows["size"].tolist(), rows["rows"].tolist(), round(target - repeats * source_size))
    return rows[["source", "size", "source_size", "target"]].assign(repeats=repeats, extra=extra)


def mix_documents(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 1,
    size: Column | None = None,
) -> DataFrame:
    """How often the mix takes each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (words, unless given), the source's
    ``source_size`` and ``target``, ``times`` and ``taken`` (``times`` x
    ``size``).  Null and empty texts have size 0, a null source is a source of
    its own, repeated rows count each, other columns are ignored and no
    documents give no rows.  The same rows and seed give the same mix.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)).cast("int")
    sized = stored(
        documents.select(
            "doc_id", "source", (word_count(F.col("text")) if size is None else size.cast("long")).alias("size")
        ).withColumn("part", part)
    )
    parts = stored(sized.groupBy("source", "size", "part").agg(F.count("*").alias("rows")))
    totals = parts.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(totals, weights, mix_share, max_repeats)
    counts = parts.groupBy("source", "size").agg(F.sum("rows").alias("rows"))
    same_source = F.col("c.source").eqNullSafe(F.col("t.source"))
    extra = (
        counts.alias("c")
        .join(targets.alias("t"), same_source)
        .select("c.source", "size", "rows", "source_size", "target")
        .groupBy("source")
        .applyInPandas(
            _extra_counts,
            "source string, size long, source_size long, target double, repeats int, extra long",
        )
    )
    before = W.partitionBy("source", "size").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    quotas = (
        parts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .alias("p")
        .join(extra.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")) & (F.col("p.size") == F.col("e.size")))
        .select("p.source", "p.size", "part", "source_size", "target", "repeats", (F.col("extra") - F.col("before")).alias("quota"))
    )
    turn = W.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    times = F.col("repeats") + (F.col("turn") <= F.col("quota")).cast("int")
    return (
        sized.withColumn("turn", F.row_number().over(turn))
        .alias("d")
        .join(
            quotas.alias("q"),
            F.col("d.source").eqNullSafe(F.col("q.source"))
            & (F.col("d.size") == F.col("q.size"))
            & (F.col("d.part") == F.col("q.part")),
        )
        .select("doc_id", "d.source", "d.size", "source_size", "target", times.alias("times"))
        .withColumn("taken", F.col("times") * F.col("size"))
    )
