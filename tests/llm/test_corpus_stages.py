"""The stages of the corpus pipeline over a few rows made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulmnrst", k=5)) for _ in range(60))


def _tables(spark, folder, documents):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, None), (None, None, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _prose(9))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_drop_copies_leaks_and_poor_texts_only(spark, scratch_dir):
    rows = [(1, _prose(1), "en", "a", 1), (1, _prose(1), "en", "a", 1), (2, _prose(1) + " more", None, None, None),
            (3, _prose(3), "en", None, None), (4, "too short", "en", "a", 9), (5, None, "en", "a", 0),
            (6, "so " + _prose(9), "en", "a", 2), (None, _prose(7), "en", "a", 3), (8, _prose(8), None, "b", None)]
    docs = _tables(spark, f"{scratch_dir}/stages", rows)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, f"{scratch_dir}/stages")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[1, 1, 2, 3, 6, 8], [1, 3, 6, 8], [1, 3, 8]]


def test_pipeline_of_nothing_is_empty(spark, scratch_dir):
    _tables(spark, f"{scratch_dir}/nothing", [])
    assert corpus_pipeline.run(spark, f"{scratch_dir}/nothing").count() == 0
