"""Language of web pages from their text, markup, address and host together.

Each page's text gets a likelihood in every language from letter trigrams counted
over documents of known language.  The language that the markup declares and the
suffix of the host count as far as the texts of pages with that declaration or
suffix bear them out, and so do the other pages of the host.  The shares of a
host lean on those of its domain, and these on all pages, so a host with few pages
has little say.  All these shares come from grouped sums over all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.letters import CLASSES, letter_grams, text_chunks
from tallyspark.llm.page_text import text_blocks
from tallyspark.llm.stages import stored
from tallyspark.llm.urls import url_host

LANGUAGES = ("de", "en", "es", "fr")
ORDER = 3

# Letters after which more text adds little that is independent.
INDEPENDENT_LETTERS = 200

# Pages whose letters are counted together.
PAGES_AT_ONCE = 512

# Pages' worth of belief that a group takes from the larger group around it.
SMOOTHING = 5.0


def trigram_chances(documents: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> np.ndarray:
    """Log-probabilities of trigrams [language, trigram] from ``lang`` and ``text``.

    At most 64^3 numbers per language, whatever the documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), CLASSES**ORDER), dtype=np.int64)
        for batch in batches:
            for language, own in batch.to_pandas().groupby("lang"):
                for _, texts in text_chunks(own["text"].tolist()):
                    grams = letter_grams(texts, ORDER)[0]
                    totals[languages.index(language)] += np.bincount(grams, minlength=CLASSES**ORDER)
        language, gram = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int64()), pa.array(gram, pa.int64()), pa.array(totals[language, gram])],
            names=["language", "gram", "n"],
        )

    counted = (
        documents.where(F.col("lang").isin(*languages))
        .select("lang", "text")
        .mapInArrow(count, "language long, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((len(languages), CLASSES**ORDER), 0.5)
    counts[counted["language"].astype(int), counted["gram"].astype(int)] += counted["n"]
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_beliefs(pages: list[str | None], chances: np.ndarray) -> np.ndarray:
    """Probability of each language for each page from its text alone."""
    texts = ["\n".join(block.text for block in text_blocks(page or "")) for page in pages]
    beliefs = np.full((len(texts), len(chances)), 1 / len(chances))
    for first, chunk in text_chunks(texts):
        grams, text_of = letter_grams(chunk, ORDER)
        letters = np.bincount(text_of, minlength=len(chunk))
        sums = np.stack([np.bincount(text_of, own[grams], len(chunk)) for own in chances], axis=1)
        sums *= np.minimum(1, INDEPENDENT_LETTERS / np.maximum(letters, 1))[:, None]
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        beliefs[first : first + len(chunk)] = odds / odds.sum(axis=1, keepdims=True)
    return beliefs


def _smoothed(frame: DataFrame, key: str, above: Column, size: int) -> DataFrame:
    """Shares of the languages among the rows of each ``key``, leaning on ``above``."""
    sums = [F.sum(F.col("beliefs")[n]) for n in range(size)]
    grouped = frame.groupBy(key).agg(
        F.array(*sums).alias("sums"), F.sum("pages").alias("pages"), F.first("above").alias("above")
    )
    return grouped.select(
        key,
        "sums",
        "pages",
        F.zip_with("sums", above, lambda own, larger: (own + SMOOTHING * larger) / (F.col("pages") + SMOOTHING)).alias(
            f"{key}_shares"
        ),
    )


def identify_languages(
    pages: DataFrame, documents: DataFrame, languages: tuple[str, ...] = LANGUAGES
) -> DataFrame:
    """The likeliest language of each page (``page_id``, ``url``, ``html``).

    ``documents`` (``lang``, ``text``) show what the languages look like.  Returns
    ``page_id``, ``language``, ``probability``, ``text_language`` (by the text
    alone) and ``declared``.  Pages without text are judged by the other evidence;
    null pages and addresses count as empty; repeated rows are judged each; other
    columns are ignored.
    """
    chances = trigram_chances(documents, languages)
    size = len(languages)

    def believe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for first in range(0, len(whole), PAGES_AT_ONCE):
                batch = whole.iloc[first : first + PAGES_AT_ONCE]
                beliefs = text_beliefs(batch["html"].tolist(), chances)
                yield batch.drop(columns="html").assign(beliefs=list(beliefs))

    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    host = url_host(F.col("url"))
    read = stored(
        pages.select(
            "page_id",
            host.alias("host"),
            F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("domain"),
            F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
            F.coalesce(declared, F.lit("")).alias("declared"),
            "html",
        ).mapInPandas(
            believe,
            "page_id long, host string, domain string, suffix string, declared string, beliefs array<double>",
        )
    )
    # One row per combination, so that a large host is summed where it is read.
    combined = stored(
        read.groupBy("host", "domain", "suffix", "declared").agg(
            F.array(*(F.sum(F.col("beliefs")[n]) for n in range(size))).alias("beliefs"), F.count("*").alias("pages")
        )
    )
    sums = combined.agg(*(F.sum(F.col("beliefs")[n]) for n in range(size)), F.sum("pages")).first()
    pages_read = sums[size] or 1
    overall = F.array(*(F.lit(((sums[n] or 0.0) + 1) / (pages_read + size)) for n in range(size)))

    marks = _smoothed(combined.withColumn("above", overall), "declared", F.col("above"), size)
    suffixes = _smoothed(combined.withColumn("above", overall), "suffix", F.col("above"), size)
    domains = _smoothed(combined.withColumn("above", overall), "domain", F.col("above"), size)
    hosts = _smoothed(
        combined.join(domains.select("domain", F.col("domain_shares").alias("above")), "domain"),
        "host",
        F.col("above"),
        size,
    )
    evidence = ("declared_shares", "suffix_shares", "host_shares")

    def fused(n: int) -> Column:
        belief = F.log(F.col("beliefs")[n] + 1e-9)
        for shares in evidence:
            belief = belief + F.log(F.col(shares)[n]) - F.log(overall[n])
        return belief + F.log(overall[n])

    best = F.array_max(F.array(*(F.struct(F.col("odds")[n].alias("odds"), F.lit(name).alias("language")) for n, name in enumerate(languages))))
    by_text = F.array_max(F.array(*(F.struct(F.col("beliefs")[n].alias("odds"), F.lit(name).alias("language")) for n, name in enumerate(languages))))
    return (
        read.join(marks.select("declared", "declared_shares"), "declared")
        .join(suffixes.select("suffix", "suffix_shares"), "suffix")
        .join(hosts.select("host", "host_shares"), "host")
        .withColumn("logs", F.array(*(fused(n) for n in range(size))))
        .withColumn("odds", F.transform("logs", lambda own: F.exp(own - F.array_max("logs"))))
        .select(
            "page_id",
            best["language"].alias("language"),
            (best["odds"] / F.aggregate("odds", F.lit(0.0), lambda total, own: total + own)).alias("probability"),
            by_text["language"].alias("text_language"),
            "declared",
        )
    )
