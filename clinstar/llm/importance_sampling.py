"""Documents drawn by how much their wording resembles a target collection.

Words and short runs of words are hashed into buckets. A bucket that is more
frequent in the target texts than in the documents has a positive gain, and a
document's weight is the mean gain of its features. Adding fixed random noise
(the Gumbel distribution) to the weights and keeping the highest sums draws
documents without replacement in proportion to their importance.

Texts are read in batches: a batch's texts are joined by a byte that no word
contains, one pass of a regular expression finds all words, and the documents'
offsets tell which runs of words would reach from one document into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.functions.ranking import with_positions
from clinstar.llm.storage import staged

BUCKETS = 10_000
LONGEST_RUN = 2
"""Words in the longest runs that count as features."""

MIN_WORDS = 20
"""Shorter documents are never drawn."""

PERCENT = 25
"""Share of the long enough documents that is drawn."""

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BETWEEN = b"\0"
_BATCH_CHARS = 1_000_000


def _batches_of_texts(texts: list[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts with A-Z lower-cased, in lists of about a million characters or one longer text."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text or "") > _BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append((text or "").encode("utf-8", "replace").lower())
        size += len(text or "")
    if batch:
        yield batch


def text_features(texts: list[bytes], buckets: int, longest_run: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the text, bucket) of every feature, and each text's number of words.

    A feature's bucket is the CRC-32 of its words joined by spaces, modulo
    ``buckets``.
    """
    ends = np.cumsum([len(t) + len(_BETWEEN) for t in texts])
    found = list(_WORD.finditer(_BETWEEN.join(texts)))
    words = [m.group() for m in found]
    owner = np.searchsorted(ends, np.fromiter((m.start() for m in found), np.int64, len(found)), "right")
    del found
    digests = list(map(zlib.crc32, words))
    owners, digested = [owner], [np.array(digests, np.int64)]
    for more in range(1, longest_run):
        # The checksum goes on over a space and the next word.
        digests = list(map(zlib.crc32, words[more:], map(zlib.crc32, repeat(b" "), digests)))
        whole = owner[more:] == owner[:-more]
        owners.append(owner[more:][whole])
        digested.append(np.array(digests, np.int64)[whole])
    return np.concatenate(owners), np.concatenate(digested) % buckets, np.bincount(owner, minlength=len(texts))


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _batches_of_texts(batch["text"].to_pylist()):
                seen += np.bincount(text_features(part, buckets)[1], minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    all_target, all_source, size = float(target.sum()), float(source.sum()), len(target)
    ratios = (target + 1.0) * (all_source + size) / ((source + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in _batches_of_texts(batch["text"].to_pylist()):
                owner, bucket, words = text_features(part, len(gains))
                features = np.bincount(owner, minlength=len(part))
                # Sums of whole numbers far below 2**53 are exact.
                total = np.bincount(owner, gains[bucket], len(part)).astype(np.int64)
                rows.append(np.stack([words, features, total // np.maximum(features, 1)]))
            columns = [pa.array(c, pa.int64()) for c in np.concatenate([np.zeros((3, 0), np.int64), *rows], axis=1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )


def _noise(seed: int) -> F.Column:
    """1000 times a Gumbel-distributed number that the seed and the id fix, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))


def draw_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the ``target`` texts.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``. Words
    are runs of ASCII letters and digits and of characters beyond ASCII, with
    A-Z lower-cased. Documents with fewer than ``min_words`` words are neither
    drawn nor counted. Returns one row per input row: ``doc_id``,
    ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank``, from
    1 for the highest score; null if not drawn. Equal scores rank by id. Null,
    empty and wordless texts have no features and weight 0. Repeated rows
    count and may be drawn each, and rows without an id share one noise value.
    """
    gains = bucket_gains(_bucket_counts(target, buckets), _bucket_counts(docs, buckets))
    # Stored, since sorting reads its input twice.
    scored = staged(_weights(docs, gains), "document-weights").withColumn("score", F.col("weight") + _noise(seed))
    short = F.col("n_words") < min_words
    ranked = with_positions(scored.withColumn("short", short), ["short", F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    drawn = ranked.where(~F.col("short")).count() * percent // 100
    rank = F.when(~F.col("short") & (F.col("place") <= drawn), F.col("place"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words")
