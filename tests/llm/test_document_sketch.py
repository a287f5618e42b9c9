from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinstar.llm import document_sketch as ds


def shingles(text: str | None) -> set[str]:
    text = " ".join((text or "").lower().split())
    return {text[i : i + 8] for i in range(max(len(text) - 7, 1))} if text else set()


def texts_with_shared_parts() -> list[tuple]:
    """Pairs of made-up texts of 2,000 characters that share a tenth, two tenths, ... of them."""
    random = np.random.default_rng(2)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz é中"))
    part = lambda n: "".join(random.choice(letters, n))
    return [(share, (same := part(200 * share)) + part(2000 - 200 * share), same + part(2000 - 200 * share)) for share in range(11)]


def test_estimates_are_close_to_exact_shares(spark):
    pairs = spark.createDataFrame(texts_with_shared_parts(), "share int, one string, other string")
    found = pairs.withColumns({"a": ds.text_sketch("one"), "b": ds.text_sketch("other")}).select(
        "one", "other", ds.resemblance("a", "b").alias("alike"), ds.containment("a", "b").alias("inside"), ds.distinct_shingles("a").alias("n")
    )
    for row in found.collect():
        one, other = shingles(row.one), shingles(row.other)
        assert row.alike == pytest.approx(len(one & other) / len(one | other), abs=0.15)
        assert row.inside == pytest.approx(len(one & other) / len(one), abs=0.2)
        assert row.n == pytest.approx(len(one), rel=0.3)


def test_short_texts_are_compared_exactly(spark):
    texts = ["the cat sat on the mat", "the cat sat on a mat", "ok", "OK ", "", None, "中文文本"]
    rows = [(a, b) for a in texts for b in texts]
    df = spark.createDataFrame(rows, "a string, b string").select("a", "b", ds.text_sketch("a").alias("x"), ds.text_sketch("b").alias("y"))
    found = df.withColumn("alike", ds.resemblance("x", "y")).withColumn("inside", ds.containment("x", "y"))
    for row in found.withColumn("together", ds.compare_texts("a", "b", "a")).collect():
        one, other = shingles(row.a), shingles(row.b)
        assert row.together == ([row.x, row.y, row.x], [row.alike, 1.0], len(one))
        assert row.alike == (len(one & other) / len(one | other) if one | other else 1.0)
        assert row.inside == pytest.approx(len(one & other) / len(one) if one else 1.0)


def test_long_texts_are_sketched_in_pieces(monkeypatch):
    text = " ".join(map(str, range(20_000)))
    whole = ds.sketch(text)
    monkeypatch.setattr(ds, "_PIECE", 1000)
    assert (ds.sketch(text) == whole).all()
    assert len(ds.sketch("x" * 200_000)) == 1


def test_merged_sketches_equal_the_sketch_of_all_shingles(spark, documents, odd_rows, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("source", "text").repartition(9)
    # One source, and rows without a source, hold many rows.
    docs = docs.unionByName(docs.withColumn("source", F.lit(None).cast("string")))
    found = ds.merge_sketches(docs.select("source", ds.text_sketch("text").alias("fingerprint")), "source").collect()
    texts = docs.groupBy("source").agg(F.collect_list("text").alias("texts")).collect()
    assert len(found) == len(texts)
    whole = {r.source: r.texts for r in texts}
    for row in found:
        hashes = np.unique(np.concatenate([ds.sketch(t) for t in whole[row.source]]))[: ds.SKETCH_SIZE]
        assert bytes(row.fingerprint) == hashes.astype("<u8").tobytes()
    odd = documents(odd_rows).select("source", ds.text_sketch("text").alias("fingerprint"))
    assert ds.merge_sketches(odd, "source").count() == 2
    assert ds.merge_sketches(odd.limit(0), "source").count() == 0
