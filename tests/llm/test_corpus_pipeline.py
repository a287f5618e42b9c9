from __future__ import annotations

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, tmp_path):
    def text(name: str) -> str:
        return " ".join(f"{name}{k}" for k in range(60))

    benchmark = " ".join(f"question{k}" for k in range(30))
    rows = [(i, text(f"story{chr(97 + i)}"), "en", "host") for i in range(12)]
    rows += [
        (20, text("storya"), "en", "host"),
        (21, "too short", "en", "host"),
        (22, " ".join(str(k) for k in range(50)), None, "host"),
        (23, f"{text('leak')} {benchmark}", "en", "host"),
        (24, None, None, None),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in found.collect()) == list(range(12))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


@pytest.mark.parametrize("position", range(4))
def test_filtering_stages_keep_the_columns(spark, documents, odd_rows, small_dir, position):
    docs = documents(odd_rows)
    assert corpus_pipeline.STAGES[position][1](spark, docs, small_dir).columns == docs.columns
