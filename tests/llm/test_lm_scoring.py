from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinstar.llm import lm_scoring
from clinstar.llm.lm_scoring import DEPTH, NEW_BYTE, score_documents


class PlainModel:
    """The same model over dictionaries: whole word so far, then two, one and no bytes, then equal chances."""

    def __init__(self, words: Counter):
        self.full, self.short = defaultdict(Counter), defaultdict(Counter)
        for word, n in words.items():
            coded, start = word + b" ", b"\0" + word
            for i, byte in enumerate(coded):
                if i < DEPTH:
                    self.full[word[:i]][byte] += n
                for length in range(min(2, i + 1) + 1):
                    self.short[length, start[i + 1 - length : i + 1]][byte] += 1

    def log10(self, word: bytes) -> float:
        total, start = 0.0, b"\0" + word
        for i, byte in enumerate(word + b" "):
            gone: set[int] = set()
            if i < DEPTH and (seen := self.full.get(word[:i])):
                escape = sum(n == 1 for n in seen.values()) + NEW_BYTE * len(seen)
                total += math.log10((seen[byte] or escape) / (sum(seen.values()) + escape))
                if seen[byte]:
                    continue
                gone = set(seen)
            for length in range(min(2, i + 1), -1, -1):
                left = {b: n for b, n in self.short.get((length, start[i + 1 - length : i + 1]), {}).items() if b not in gone}
                if left:
                    total += math.log10(left.get(byte, len(left)) / (sum(left.values()) + len(left)))
                if byte in left:
                    break
                gone |= set(left)
            else:
                total -= math.log10(256 - len(gone))
        return total


def words_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_scores_equal_a_plain_model(documents):
    taught = ["the cat sat on the mat", "The dog sat", "a cat and a dog", None, "internationalization " * 3 + "of-something-even-longer-than-that"]
    asked = ["the cat", "dog sits on the cab", "zebra", "", None, "of-something-even-longer-than-this", "ünï the"]
    docs = documents([*enumerate(taught), *enumerate(asked, 100), (100, asked[0])]).withColumn("held_out", F.col("doc_id") >= 100)
    counts = Counter(w for t in taught for w in words_of(t))
    total, distinct = sum(counts.values()), len(counts)
    model = PlainModel(counts)
    rows = score_documents(docs.drop("lang")).collect()
    assert len(rows) == len(taught) + len(asked) + 1
    texts = dict([*enumerate(taught), *enumerate(asked, 100)])
    for row in rows:
        words = words_of(texts[row.doc_id])
        assert (row.held_out, row.train_tokens) == (row.doc_id >= 100, total)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words))
        assert row.score == pytest.approx(sum(map(model.log10, words)), rel=1e-5)


def test_held_out_texts_are_likelier_than_under_word_frequencies(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("held_out", F.col("doc_id") % 5 == 0)
    score, base = score_documents(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_scores_do_not_depend_on_how_the_vocabulary_is_dealt(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("held_out", F.col("doc_id") % 5 == 0)
    few = {r.doc_id: r.score for r in score_documents(docs).collect()}
    monkeypatch.setattr(lm_scoring, "STRETCH_WORDS", 500)
    many = {r.doc_id: r.score for r in score_documents(docs).collect()}
    assert many == pytest.approx(few, rel=1e-5)


def test_odd_documents_and_nothing_to_learn(documents, odd_rows):
    docs = documents(odd_rows)
    found = score_documents(docs.withColumn("held_out", F.lit(None).cast("boolean"))).collect()
    assert len(found) == len(odd_rows) and all(math.isfinite(r.score) and r.score < 0 for r in found)
    unlearned = score_documents(docs.withColumn("held_out", F.lit(True))).collect()
    assert {r.train_tokens for r in unlearned} == {0} and all(math.isfinite(r.score) for r in unlearned)
    assert next(r.score for r in unlearned if r.doc_id == 0) == pytest.approx(-math.log10(256))
    assert score_documents(documents([]).withColumn("held_out", F.lit(False))).count() == 0
