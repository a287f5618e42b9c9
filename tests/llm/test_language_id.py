from __future__ import annotations

from pyspark.sql import functions as F

from clinstar.llm.language_id import fit_languages, keep_known_language, predict_languages


def test_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.col("doc_id") % 2 == 0
    trees = fit_languages(docs.where(~held_out))
    found = predict_languages(docs.where(held_out), trees).join(docs, "doc_id").where("lang is not null")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total > 0
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_documents(documents, odd_rows):
    taught = documents([(1, "the cat sat on the mat", "en"), (2, "die katze sitzt auf der matte", "de"), (3, None, "fr"), (4, "x", None)])
    trees = fit_languages(taught)
    assert trees.languages == ["de", "en"]
    docs = documents([*odd_rows, (90, "12 34 !"), (91, "the mat"), (92, "auf die matte")])
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs, trees).collect()}
    assert found[0] == found[1] == found[2] == found[90] == "und"
    assert (found[91], found[92]) == ("en", "de")
    assert predict_languages(docs, trees).count() == docs.count()
    assert {r.doc_id for r in keep_known_language(docs, trees).collect()} == set(found) - {0, 1, 2, 90, None}


def test_nothing_learned(documents, odd_rows):
    trees = fit_languages(documents([]))
    assert {r.lang_pred for r in predict_languages(documents(odd_rows), trees).collect()} == {"und"}
    assert predict_languages(documents([]), trees).count() == 0
