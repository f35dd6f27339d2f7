"""Quality rules for documents as a short-circuit cascade of built-in functions.

Every document gets its word statistics and two base rules.  Documents that pass
them go through further rules, which stop at the first that rejects.  A bounded
sample tells how often each rule rejects and how long it takes; the rule that
rejects most per second comes first.  The order changes the time, never which
documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stages import stored
from tallyspark.llm.words import WHITE_SPACE, bound, without, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rows of the sample that orders the rules.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` says of a text (and its statistics) whether it is poor."""

    name: str
    rejects: Column


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def default_rules() -> list[Rule]:
    text = _text()
    letters = F.length(without(text, WHITE_SPACE + SYMBOLS + "!.,;:?-0123456789"))
    capitals = F.length(text) - F.length(without(text, CAPITALS))
    lines = F.size(F.filter(F.split(text, "\n"), _has_word))
    return [
        Rule("symbols", F.col("n_symbols") > 0.3 * F.col("n_words")),
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 25 * F.col("n_words"))),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.3 * lines),
        Rule("capitals", capitals > 0.5 * letters),
    ]


def _has_word(line: Column) -> Column:
    return F.length(without(line, WHITE_SPACE)) > 0


def repeated_window_words(own_words: Column) -> Column:
    """Words inside windows of three words that the text holds more than once.

    Windows are compared by 64-bit hashes.
    """

    def covered(windows: Column) -> Column:
        def repeated(window: Column, at: Column) -> Column:
            same = [F.get(windows, at + step)["hash"] == window["hash"] for step in (-1, 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

        places = F.array_sort(F.transform(F.filter(windows, repeated), lambda window: window["at"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            places,
            start,
            lambda state, at: F.struct(
                at.alias("last"), (state["words"] + F.least(F.lit(3), at - state["last"])).alias("words")
            ),
            lambda state: state["words"],
        )

    def count(own: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(own) - 3),
            lambda at: F.struct(
                F.xxhash64(F.get(own, at), F.get(own, at + 1), F.get(own, at + 2)).alias("hash"),
                at.alias("at"),
            ),
        )
        return F.when(F.size(own) > 3, bound(F.array_sort(windows), covered)).otherwise(0)

    return bound(own_words, count).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as ``record``, its ``text`` and the statistics.

    The statistics are unpacked from one generated row, so that filters on them
    don't work them out again.
    """
    text = _text()
    lines = F.filter(F.split(text, "\n"), _has_word)
    statistics = bound(
        words(text),
        lambda own: F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.length(without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))
            .cast("long")
            .alias("n_dup_lines"),
            repeated_window_words(own).alias("n_repeat_words"),
        ),
    )
    return documents.select(F.struct("*").alias("record"), "text", F.inline(F.array(statistics)))


def order_rules(documents: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected share per second, both measured on a sample."""
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = stored(text_statistics(documents.select("text").sample(share, seed=1)).drop("record"))
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int"))).first()[0]
        gain[rule.name] = (rejected or 0.0) / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: (-gain[rule.name], rule.name))


def _judged(documents: DataFrame, rules: list[Rule] | None) -> DataFrame:
    statistics = text_statistics(documents)
    ordered = order_rules(documents, default_rules() if rules is None else rules)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    cascade = reduce(
        lambda chain, rule: chain.when(rule.rejects, F.lit(rule.name)),
        ordered,
        F.when(F.col("base_failed"), F.lit(None).cast("string")),
    )
    return (
        statistics.withColumn("base_failed", failed)
        .withColumn("rejected_by", cascade)
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )


def judge_documents(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Judge each document (``doc_id``, ``text``) by the base rules and ``rules``.

    Returns ``doc_id``, the statistics ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed``,
    ``rejected_by`` (the first further rule that rejects, else null) and
    ``kept``.  Null and empty texts have no words and fail the base rules;
    repeated rows are judged each; other columns are ignored.
    """
    return _judged(documents.select("doc_id", "text"), rules).select(
        "record.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "rejected_by",
        "kept",
    )


def good_documents(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``documents``, with all their columns, that pass every rule."""
    return _judged(documents, rules).where("kept").select("record.*")
