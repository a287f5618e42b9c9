"""Documents that contain passages of a test set, found by spaced-seed hashing.

A mask looks at some positions of a run of words and ignores the others, so a
replaced word at an ignored position does not hide a match. Masked runs of the
test items are looked up for every position of every document. Around each hit
the item is laid along the document and compared word by word; the overlap
counts if it is long enough and few of its words differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASKS = ("11111", "110111", "11010011")
"""Positions of a run of words that a seed compares (1) and ignores (0).

Wherever words are replaced, an overlap within the limits below has a run that
one of these masks finds.
"""

MIN_ITEM_WORDS = 8
"""Fewest words of a test item that is searched for."""

MIN_WORDS = 13
"""Equal words of an overlap that counts; for shorter items four fifths of their words."""

MIN_SHARE = 0.8
"""Share of an overlap's words that must be equal."""

BLOCK_CHARS = 32_000_000
"""Characters of test items that are compared with the documents at a time."""

_MISMATCH = -round(MIN_SHARE / (1 - MIN_SHARE))
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, max(map(len, MASKS)), dtype=np.uint64) | np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    """Words without case and ASCII punctuation."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def _seeds(ids: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a masked run starts and its hash; runs with a word 0 are left out."""
    n = max(0, len(ids) - len(mask) + 1)
    used = [i for i, bit in enumerate(mask) if bit == "1"]
    known = ids > 0
    whole = known[used[0] : used[0] + n].copy()
    for i in used[1:]:
        whole &= known[i : i + n]
    at = np.flatnonzero(whole)
    found = np.zeros(len(at), np.uint64)
    for i in used:
        found += ids[at + i].astype(np.uint64) * _FACTORS[i]
    return at, found


class TestItems:
    """The words and seeds of a block of test items."""

    def __init__(self, items: list[tuple[int, str]]):
        words = [words_of(text) for _, text in items]
        self.keys = [key for key, _ in items]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws), 1)}
        self.items = [self.numbered(ws) for ws in words]
        self.seeds = []
        for mask in MASKS:
            rows = [(i, *_seeds(ids, mask)) for i, ids in enumerate(self.items) if len(ids) >= MIN_ITEM_WORDS]
            hashes = np.concatenate([h for _, _, h in rows] or [np.zeros(0, np.uint64)])
            owner = np.concatenate([np.full(len(h), i) for i, _, h in rows] or [np.zeros(0, np.int64)])
            starts = np.concatenate([at for _, at, _ in rows] or [np.zeros(0, np.int64)])
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((hashes[order], owner[order], starts[order]))

    def numbered(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def overlaps(self, words: list[bytes]) -> list[tuple[int, int, int, int]]:
        """(item, first word in the document, words, equal words) of each item's best overlap."""
        ids = self.numbered(words)
        laid: set[tuple[int, int]] = set()
        for mask, (hashes, owner, starts) in zip(MASKS, self.seeds):
            at, found = _seeds(ids, mask)
            low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
            for hit in np.flatnonzero(high > low):
                rows = slice(low[hit], high[hit])
                laid.update(zip(owner[rows].tolist(), (at[hit] - starts[rows]).tolist()))
        best: dict[int, tuple[int, int, int, int]] = {}
        for item, offset in sorted(laid):
            first, length, equal = self._compare(ids, self.items[item], offset)
            enough = min(MIN_WORDS, MIN_SHARE * len(self.items[item]))
            if equal >= enough and equal > best.get(item, (0, 0, 0, 0))[3]:
                best[item] = (self.keys[item], first, length, equal)
        return list(best.values())

    @staticmethod
    def _compare(ids: np.ndarray, item: np.ndarray, offset: int) -> tuple[int, int, int]:
        """The stretch of the item laid at ``offset`` with the most equal words, of those with ``MIN_SHARE`` equal.

        It begins and ends with an equal word.
        """
        low, high = max(0, offset), min(len(ids), offset + len(item))
        same = ids[low:high] == item[low - offset : high - offset]
        sums = np.concatenate([[0], np.cumsum(np.where(same, 1, _MISMATCH))])
        counts = np.concatenate([[0], np.cumsum(same)])
        starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)
        equal = counts - counts[starts]
        end = int(equal.argmax())
        start = int(starts[end])
        start += int(same[start:end].argmax()) if end > start else 0
        return low + start, end - start, int(equal[end])


def find_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Overlaps of whole documents with test items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``first_word``
    (position in the document), ``n_words`` and ``n_equal`` of the overlap with
    the most equal words per document row and item row. Words are compared
    without case and ASCII punctuation. Items of fewer than eight words are too
    common to search for; they, null texts and empty tables match nothing.

    Items are held in memory in blocks of about ``BLOCK_CHARS`` characters,
    each compared with all documents, so a test set of any size is searched.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        tests = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            index = TestItems(tests.value)
            for batch in batches:
                hits = [
                    (doc_id.as_py(), *hit)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for hit in index.overlaps(words_of(text.as_py()))
                ]
                columns = list(zip(*hits)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
                )

        part = docs.mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that overlap no test item, with all their columns."""
    hits = find_overlaps(docs, items).select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti")
