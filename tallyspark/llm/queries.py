"""The operators of this package applied to the tables of a data folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``, works on the
whole table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.filter_audit import audit_filters
from tallyspark.llm.infilling import fill_in_middle, restored_text
from tallyspark.llm.language import identify_languages
from tallyspark.llm.mixing import mix_documents
from tallyspark.llm.near_duplicates import group_near_duplicates
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.page_text import extract_main_text
from tallyspark.llm.quality_rules import judge_documents
from tallyspark.llm.sharding import shard_of, shuffle_into_shards
from tallyspark.llm.toxicity import score_toxicity
from tallyspark.llm.url_rules import judge_addresses
from tallyspark.llm.vector_duplicates import group_near_vectors

SHARDS = 24
SHARD_SEED = 1


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as pieces of training sequences of 4096 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 24, its place there and its shard of 25.

    The texts themselves go through the shuffle; the result keeps their size and
    CRC-32, so that written shards can be checked against it.
    """
    sharded = shuffle_into_shards(table(spark, sf_dir, "documents"), SHARDS, SHARD_SEED)
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1, SHARD_SEED).alias("grown_shard"),
    )


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    return judge_documents(table(spark, sf_dir, "documents")).drop("rejected_by")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mix_documents(table(spark, sf_dir, "documents")).drop("source", "times")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return group_near_duplicates(table(spark, sf_dir, "documents"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its links and its group of near duplicates."""
    return group_near_vectors(table(spark, sf_dir, "embeddings"))


def trusted_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, sf_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, sf_dir, "pages"))


def address_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which rule."""
    return judge_addresses(table(spark, sf_dir, "pages"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every page by text, markup, address and host."""
    return identify_languages(table(spark, sf_dir, "pages"), table(spark, sf_dir, "documents"))


def filter_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of the filters."""
    return audit_filters(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from four fifths of the labels.

    Labels of documents with ``held_out`` teach nothing, so they can test the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, sf_dir, "labels").where(~held_out)
    scored = score_toxicity(table(spark, sf_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut for learning to fill gaps, with proof that it can be restored."""
    cut = fill_in_middle(table(spark, sf_dir, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
