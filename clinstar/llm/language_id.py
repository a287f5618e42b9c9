"""Language of whole texts by compression: which language's byte contexts code it shortest.

One context tree per language is fitted on a sample of labelled documents and
then frozen. A text's code length under each tree is the sum over its words;
the language with the shortest code wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.llm.ppm import ByteContexts, WordNumbers, pack

ORDER = 4
"""Bytes of context."""

SAMPLE_DOCS = 300
"""About how many documents are sampled per language to fit its tree."""

SAMPLE_CHARS = 20_000
"""Documents longer than this are not used for fitting; all are predicted."""

UNKNOWN = "und"

_CACHED_WORDS = 300_000
_LETTER = regex.compile(r"\p{L}")


class LanguageTrees:
    """Frozen context trees, one per language in alphabetical order."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        self.trees = []
        for language in self.languages:
            counts = Counter(w for t in texts[language] for w in t.encode("utf-8", "replace").lower().split())
            words = list(counts)
            grams, firsts = pack(words, ORDER)
            sizes = np.diff(np.append(firsts, len(grams)))
            self.trees.append(ByteContexts(grams, np.repeat(np.fromiter(counts.values(), np.int64), sizes), ORDER))

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word (rows) under each language (columns)."""
        if not words or not self.trees:
            return np.zeros((len(words), len(self.trees)))
        grams, firsts = pack(words, ORDER)
        distinct, where = np.unique(grams, return_inverse=True)
        by_gram = np.stack([t.log_probability(distinct) for t in self.trees], axis=1)
        return np.add.reduceat(by_gram[where], firsts, axis=0)


class Predictor:
    """Predicts texts with frozen trees, scoring each different word once."""

    def __init__(self, trees: LanguageTrees):
        self.trees = trees
        self._forget()

    def _forget(self) -> None:
        self.numbers = WordNumbers()
        self.scores = np.zeros((0, len(self.trees.languages)))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language and its share of probability for each text."""
        if len(self.numbers) > _CACHED_WORDS:
            self._forget()
        known = len(self.numbers)
        usable = [bool(self.trees.languages and t and _LETTER.search(t)) for t in texts]
        numbered = [
            np.fromiter(map(self.numbers.__getitem__, t.encode("utf-8", "replace").lower().split()), np.int64)
            if ok
            else None
            for t, ok in zip(texts, usable)
        ]
        self.scores = np.concatenate([self.scores, self.trees.word_scores(list(self.numbers)[known:])])
        return [(UNKNOWN, 0.0) if ids is None else self._best(self.scores[ids].sum(axis=0)) for ids in numbered]

    def _best(self, logs: np.ndarray) -> tuple[str, float]:
        best = int(logs.argmax())
        return self.trees.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageTrees:
    """Trees for every language in ``lang``, from a sample of ``labelled`` documents.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows where text or
    lang is null or the text exceeds ``SAMPLE_CHARS`` are not used. The sample
    is chosen by a hash of ``doc_id`` and has about ``sample_docs`` documents
    per language at any input size, so the driver holds a bounded amount.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS)
    )
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageTrees({})
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 40)) / float(1 << 40)
    chosen: Column = reduce(
        lambda a, b: a | b, ((F.col("lang") == r["lang"]) & (place < sample_docs / r["count"]) for r in sizes)
    )
    texts: dict[str, list[str]] = {}
    for row in labelled.where(chosen).orderBy("doc_id").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageTrees(texts)


def predict_languages(docs: DataFrame, trees: LanguageTrees) -> DataFrame:
    """The language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is read. Returns one
    row per input row: ``doc_id``, ``lang_pred`` and ``score``, the language's
    share of probability between 0 and 1. Texts that are null or have no
    letter, and all texts if no language was learned, are ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(trees)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = predictor.predict(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_known_language(docs: DataFrame, trees: LanguageTrees) -> DataFrame:
    """The rows of ``docs`` whose text has a recognised language, with all their columns.

    Rows without a ``doc_id`` cannot be matched to a prediction and go.
    """
    known = predict_languages(docs, trees).where(F.col("lang_pred") != UNKNOWN)
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi")
