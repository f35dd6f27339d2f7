"""Allowing and blocking pages by their address.

Rules for hosts and paths come first.  For other pages, names that are run
together are split into words by the likeliest way to write them (Viterbi over
word counts of the pages' own texts), and a naive Bayes model over the words of
host and path decides.  It learns from the pages' own addresses: hosts with a
word known to be unwanted count as blocked, all others as allowed, so words that
come along with unwanted ones count against a page too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stages import stored
from tallyspark.llm.urls import url_host, url_path

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

UNWANTED_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "bingo", "casino", "cheap", "clickbait", "escort", "gambling", "jackpot",
    "loans", "malware", "phishing", "pills", "poker", "porn", "replica", "scam", "sex", "slots", "spam", "track",
    "tracker", "tracking", "viagra", "warez", "xxx",
)

# Letters that a word may have; a longer run has no known word of its own.
LONGEST_WORD = 20

# Times that each unwanted word counts as seen, so that it can be split off.
KNOWN_WORD_COUNT = 1000

# Times that a word counts as seen in either class beyond what was seen.
SMOOTHING = 0.1


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits a host (or a parent domain) and the start of a path."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda one: len(one[0])):
        own_host, _, own_path = rule.partition("/")
        fits = (host == own_host) | host.endswith(f".{own_host}")
        found = F.when(fits & path.startswith(f"/{own_path}"), F.lit(rule)).otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each run of a-z comes in the text of ``pages`` (``html``)."""
    text = F.lower(F.regexp_replace("html", "<[^>]*>", " "))
    found = pages.select(F.explode(F.split(text, "[^a-z]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    return found.groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, chances: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words that ``name`` is written from.

    ``chances`` holds log-probabilities; a word that is not there costs
    ``unknown`` and a factor of ten for each letter.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            chance = chances.get(word, unknown - math.log(10) * len(word))
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def name_words(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each distinct ``name`` (a run of a-z) into ``words``."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))
    parts = (
        names.select("name", starts)
        .select("name", "start", F.explode(lengths).alias("size"))
        .select("name", F.expr("substring(name, start, size)").alias("word"))
        .distinct()
    )
    known = parts.join(counts, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known")
    )

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [
                split_name(name, {part["word"]: math.log(part["n"] / total) for part in known}, -math.log(total))
                for name, known in zip(batch["name"], batch["known"], strict=True)
            ]
            yield pd.DataFrame({"name": batch["name"], "words": words})

    return known.mapInPandas(split, "name string, words array<string>")


def _names(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z]+"), "")


def judge_addresses(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    unwanted: tuple[str, ...] = UNWANTED_WORDS,
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``, ``html``) by its address.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else
    null) and ``verdict``: that rule's, or else the model's.  A null address or one
    without ``://`` has an empty host and path, fits no rule and is allowed unless
    most pages are unwanted.  Repeated rows are judged each; other columns are
    ignored.
    """
    spark = pages.sparkSession
    located = stored(
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    )
    seeds = spark.createDataFrame([(word, KNOWN_WORD_COUNT) for word in unwanted], "word string, n long")
    counts = stored(word_counts(pages).unionAll(seeds).groupBy("word").agg(F.sum("n").alias("n")))
    # The last label of a host says who runs it, not what it is about.
    hosts = located.select("host").distinct().withColumn(
        "name", F.explode_outer(_names(F.regexp_replace("host", r"\.[^.]*$", "")))
    )
    split = name_words(hosts.select("name").where("name is not null").distinct(), counts)
    host_words = stored(
        hosts.join(split, "name", "left")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("words")).alias("words"))
        .withColumn("blocked", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))))
    )
    paths = located.select("path").distinct().select("path", F.explode(_names(F.col("path"))).alias("word"))
    seen = (
        host_words.select(F.explode("words").alias("word"), "blocked")
        .unionAll(
            located.select("host", "path")
            .distinct()
            .join(host_words, "host")
            .select(F.explode(_names(F.col("path"))).alias("word"), "blocked")
        )
        .groupBy("word")
        .agg(F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good"))
    )
    totals = seen.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad, good = (math.log((totals[n] or 0) + SMOOTHING * (totals[2] + 1)) for n in (0, 1))
    # An unwanted word counts as seen once more on a blocked host.
    known = F.col("word").isin(*unwanted).cast("int")
    weight = F.log(F.col("bad") + known + SMOOTHING) - F.log(F.col("good") + SMOOTHING) - (bad - good)
    weights = stored(seen.select("word", weight.alias("weight")))
    host_scores = (
        host_words.select("host", F.explode("words").alias("word"))
        .join(weights, "word")
        .groupBy("host")
        .agg(F.sum("weight").alias("host_score"))
    )
    path_scores = paths.join(weights, "word").groupBy("path").agg(F.sum("weight").alias("path_score"))
    shares = host_words.agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    prior = math.log(((shares[0] or 0) + 1) / ((shares[1] or 0) + 1))
    score = reduce(
        lambda total, part: total + F.coalesce(F.col(part), F.lit(0.0)), ("host_score", "path_score"), F.lit(prior)
    )
    by_rule = F.create_map(*(F.lit(part) for rule in rules for part in rule))[F.col("rule")]
    return (
        located.join(host_scores, "host", "left")
        .join(path_scores, "path", "left")
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce(by_rule, F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
        )
    )
