"""The whole pipeline over a small folder made for the test, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_runs_over_odd_documents(spark, tmp_path):
    # Made-up prose with a repeated row, rows without an id, copies, junk and clashing columns.
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=120)) for _ in range(60)]
    rows = [(n, text, "en", f"s{n % 3}", len(text), 7, "x") for n, text in enumerate(texts)]
    rows += [rows[3], (100, texts[5], "en", "s0", 0, 7, "x"), (None, texts[7] + " end", None, None, None, None, None)]
    rows += [(101, None, "en", None, 0, 7, "x"), (102, "#%$&XQZ!|{}" * 90, "en", "s1", 0, 7, "x")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, times int, record string"
    documents = spark.createDataFrame(rows, schema)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.range(60).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == documents.columns, name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    found = Counter(row.doc_id for row in packed.collect())
    assert found == Counter(row.doc_id for row in kept.collect())
    assert not {100, 101, 102} & found.keys()
    assert len(found) > 50
