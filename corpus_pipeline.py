"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder with the other tables.  All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.mixing import mix_documents
from tallyspark.llm.near_duplicates import group_near_duplicates
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.perplexity import judge_perplexity
from tallyspark.llm.quality_rules import good_documents
from tallyspark.llm.queries import table, trusted_ids
from tallyspark.session import job_folder


def drop_unlikely_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a language model of trusted documents finds likely enough."""
    verdicts = judge_perplexity(docs, trusted_ids(spark, sf_dir))
    return docs.join(verdicts.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id are one document and stay together.
    """
    groups = group_near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    times = mix_documents(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("times").alias("times")).where("times > 0")
    # Packed into one column, so that no column of the documents can clash.
    rows = docs.select(F.struct("*").alias("record"))
    return (
        rows.join(times, F.col("record.doc_id").eqNullSafe(F.col("id")))
        .select("record", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("record.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_unlikely_text),
    ("quality_rules", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage is written once."""
    folder = job_folder(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
