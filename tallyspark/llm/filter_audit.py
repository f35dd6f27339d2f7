"""What each filter of a cleaning chain removes, in every order of the filters.

Filters overlap: which one removes a document depends on those before it.  The
filters applied so far are a state, a subset of all filters, and applying one more is
an edge to the next state.  Every order of the filters is a path through these states.
Counting the documents once per edge therefore tells every step of every order, and
counting the paths that reach the start of an edge and leave its end tells how many
orders share it, which weighs a filter's removals over all orders (its Shapley value).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stages import stored
from tallyspark.llm.words import bound, without, words

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_UPPER_PERCENT = 2
MARKS = "[#$%&*|]"

# The filter that compares documents with each other.
COPY = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails: A few words, B repeated words, C capitals, D marks."""
    text = F.coalesce(text, F.lit(""))
    counts = bound(
        words(text), lambda own: F.struct(F.size(own).alias("n"), F.size(F.array_distinct(own)).alias("distinct"))
    )
    capitals = F.length(text) - F.length(without(text, UPPER_CASE))
    return {
        "A": counts["n"] < MIN_WORDS,
        "B": 100 * counts["distinct"] < MIN_DISTINCT_PERCENT * counts["n"],
        "C": 100 * capitals > MAX_UPPER_PERCENT * F.length(text),
        "D": text.rlike(MARKS),
    }


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (source) and ``failed``, a bit for each filter from A to E.

    The last filter rejects a text that a document with a smaller id has as well.
    """
    text = F.coalesce("text", F.lit(""))
    read = stored(
        documents.select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            F.sha2(text, 256).alias("digest"),
            F.array(*text_failures(F.col("text")).values()).alias("fails"),
        )
    )
    originals = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    failed = sum((F.col("fails")[n].cast("int") * (1 << n) for n in range(4)), copy.cast("int") * (1 << 4))
    # Joined by document, so a text with very many copies stays spread out.
    return read.join(originals, ["doc_id", "digest"], "left").select("doc_id", "part", failed.alias("failed"))


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """Orders that reach each state from no filter, and that lead on to all of them."""
    states = 1 << filters
    reach, leave = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state in range(states):
        for step in range(filters):
            if not state >> step & 1:
                reach[state | 1 << step] += reach[state]
    for state in reversed(range(states)):
        for step in range(filters):
            if not state >> step & 1:
                leave[state] += leave[state | 1 << step]
    return reach, leave


def _steps(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step, state before it, filter) of every order of the filters."""
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, number in enumerate(order, start=1):
            steps.append(("".join(names[one] for one in order), step, state, number))
            state |= 1 << number
    return steps


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Removals of five filters for each source of ``documents``, order and step.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  Returns ``part`` (source), ``filter_order``, ``step``,
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed earlier), ``unique_fails`` (failing this filter only), ``good_lost`` and
    ``toxic_lost`` (removed here with quality or toxic 1) and ``shapley`` (the filter's
    removals summed over all orders).

    Null texts count as empty and null sources as an empty name.  Repeated rows count
    each; a document is only a copy of one with a smaller id, so rows that share an id,
    and rows without one, are not copies of each other.  Labels that are missing or
    null count as 0, and of repeated ones the larger counts.  Other columns are ignored.
    """
    spark = documents.sparkSession
    names = "ABCD" + COPY
    reach, leave = path_counts(len(names))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counted = (
        failed_filters(documents)
        .join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.coalesce("good", F.lit(0))).alias("good"),
            F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"),
        )
    )
    # Every edge of the lattice: 5 filters from each state without them.
    edges = F.array(
        *(
            F.struct(
                F.lit(state).alias("state"),
                F.lit(number).alias("filter"),
                F.lit(1 << number).alias("bit"),
                F.lit(reach[state] * leave[state | 1 << number]).alias("orders"),
            )
            for state in range(1 << len(names))
            for number in range(len(names))
            if not state >> number & 1
        )
    )
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    present = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(condition: Column, value: str) -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    removals = (
        counted.select("*", F.inline(edges))
        .groupBy("part", "state", "filter", "orders")
        .agg(
            total(present & ~fails, "rows").alias("kept"),
            total(present & fails, "rows").alias("removed"),
            total(~present & fails, "rows").alias("redundant"),
            total(F.col("failed") == F.col("bit"), "rows").alias("unique_fails"),
            total(present & fails, "good").alias("good_lost"),
            total(present & fails, "toxic").alias("toxic_lost"),
        )
    )
    # Sixteen edges for each part and filter.
    weighed = removals.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    # 600 rows: five steps of each of the 120 orders.
    steps = spark.createDataFrame(_steps(names), "filter_order string, step int, state int, filter int")
    return (
        removals.join(weighed, ["part", "filter"])
        .join(F.broadcast(steps), ["state", "filter"])
        .select(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            "good_lost",
            "toxic_lost",
            "shapley",
        )
    )
