"""Small fingerprints of texts that tell how much two texts have in common.

A text's shingles are all runs of eight characters. Its fingerprint keeps the
smallest hashes of its different shingles (a bottom-k sketch). The smallest
hashes of two texts together are a random sample of their joint shingles, so
the share of them found in both fingerprints estimates the resemblance of the
texts. Fingerprints of parts merge into the fingerprint of the whole, whatever
the parts are: pieces of a long text, or all documents of a source.

Characters are used rather than words so that texts of few words, and of
languages without spaces, have shingles to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_CHARS = 8
SKETCH_SIZE = 128
"""Hashes in a fingerprint. Estimated shares are off by about 0.04 on average."""

_PIECE = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HELD_GROUPS = 10_000


def _hashes(codes: np.ndarray) -> np.ndarray:
    """One hash for each shingle of a run of code points; a shorter run is one shingle."""
    width = min(SHINGLE_CHARS, len(codes))
    hashes = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * _FACTOR + codes[i : i + len(hashes)]
    for shift in (32, 29, 32):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * _FACTOR
    return hashes ^ (hashes >> np.uint64(32))


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The smallest different hashes in ascending order, ``SKETCH_SIZE`` at most."""
    if len(hashes) > 8 * SKETCH_SIZE:
        # Hashes are spread evenly, so a small share of their range nearly always holds enough of them.
        low = np.unique(hashes[hashes < np.uint64(2**64 // len(hashes) * 4 * SKETCH_SIZE)])
        if len(low) >= SKETCH_SIZE:
            return low[:SKETCH_SIZE]
    return np.unique(hashes)[:SKETCH_SIZE]


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of everything that either sketch was made from."""
    return np.union1d(one, other)[:SKETCH_SIZE]


def sketch(text: str | None) -> np.ndarray:
    """The sketch of a text; empty for null and blank texts.

    Letter case and the kind and amount of white space make no difference.
    """
    codes = np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    last = max(len(codes) - SHINGLE_CHARS + 1, 1)
    pieces = (codes[i : min(i + _PIECE, last) + SHINGLE_CHARS - 1] for i in range(0, last, _PIECE))
    return reduce(merged, (_smallest(_hashes(p)) for p in pieces)) if len(codes) else codes


def _share_of_both(one: np.ndarray, other: np.ndarray) -> float:
    joint = merged(one, other)
    return float(np.isin(joint, np.intersect1d(one, other)).mean()) if len(joint) else 1.0


def _distinct(hashes: np.ndarray) -> float:
    return float(len(hashes)) if len(hashes) < SKETCH_SIZE else (SKETCH_SIZE - 1) * 2.0**64 / float(hashes[-1])


def _sketches(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v or b"", "<u8") for v in column.to_pylist()]


def _stored(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").tobytes()


def text_sketch(text: Column | str) -> Column:
    """The fingerprint of a text column as bytes, eight for each hash; no bytes for null and blank texts."""

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((_stored(sketch(t.as_py())) for t in texts), pa.binary())

    return of(F.col(text) if isinstance(text, str) else text)


def resemblance(one: Column | str, other: Column | str) -> Column:
    """Estimated share of the shingles of two fingerprinted texts that both have, from 0 to 1.

    Exact while both together have no more different shingles than a
    fingerprint has hashes. Two empty fingerprints are alike (1).
    """

    @F.arrow_udf("double")
    def of(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(map(_share_of_both, _sketches(ones), _sketches(others)), pa.float64())

    return of(one, other)


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Estimated share of the shingles behind ``inner`` that ``outer`` has too, from 0 to 1; 1 if there are none."""

    def share(one: np.ndarray, other: np.ndarray) -> float:
        if not len(one):
            return 1.0
        return min(_share_of_both(one, other) * _distinct(merged(one, other)) / _distinct(one), 1.0)

    @F.arrow_udf("double")
    def of(inners: pa.Array, outers: pa.Array) -> pa.Array:
        return pa.array(map(share, _sketches(inners), _sketches(outers)), pa.float64())

    return of(inner, outer)


def distinct_shingles(fingerprint: Column | str) -> Column:
    """Estimated number of different shingles behind a fingerprint; exact if it is not full."""

    @F.arrow_udf("double")
    def of(fingerprints: pa.Array) -> pa.Array:
        return pa.array(map(_distinct, _sketches(fingerprints)), pa.float64())

    return of(fingerprint)


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Fingerprint a text and others in one step, and estimate how alike the text is to each of them.

    A struct of ``sketches`` (of the text, then of the others), ``alike`` (one
    number for each other text) and ``distinct`` (shingles of the text), as
    the functions above give them one by one.
    """

    @F.arrow_udf("sketches array<binary>, alike array<double>, distinct double")
    def of(*columns: pa.Array) -> pa.Array:
        sketches, alike, distinct = [], [], []
        for row in zip(*columns):
            own, *rest = (sketch(t.as_py()) for t in row)
            sketches.append([_stored(s) for s in (own, *rest)])
            alike.append([_share_of_both(own, s) for s in rest])
            distinct.append(_distinct(own))
        parts = [pa.array(sketches, pa.list_(pa.binary())), pa.array(alike, pa.list_(pa.float64())), pa.array(distinct, pa.float64())]
        return pa.StructArray.from_arrays(parts, ["sketches", "alike", "distinct"])

    return of(text, *others)


def merge_sketches(fingerprints: DataFrame, by: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint for each value of ``by``, as if made from all texts behind its rows.

    Tasks merge their own rows first, and what they found is merged in two
    steps, so a value that most rows share never gathers in one task. Null is
    a value of its own. Returns ``by`` and ``column``.
    """
    kind = fingerprints.schema[by].dataType.simpleString()
    schema = f"`{by}` {kind}, `{column}` binary"

    def merge_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() % 256
        held: dict[object, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            values = pa.array(held, type=value_type)
            merges = pa.array(map(_stored, held.values()), pa.binary())
            return pa.RecordBatch.from_arrays([values, merges, pa.array([part] * len(held), pa.int32())], [by, column, "part"])

        for batch in batches:
            value_type = batch[by].type
            for value, hashes in zip(batch[by].to_pylist(), _sketches(batch[column])):
                held[value] = merged(held[value], hashes) if value in held else hashes
            if len(held) > _HELD_GROUPS:
                yield rows()
                held.clear()
        if held:
            yield rows()

    def merge_all(rows: pa.Table) -> pa.Table:
        whole = reduce(merged, _sketches(rows[column]))
        return pa.table([rows[by].slice(0, 1), pa.array([_stored(whole)], pa.binary())], [by, column])

    own = fingerprints.select(by, column).mapInArrow(merge_own, f"{schema}, part int")
    return own.groupBy(by, "part").applyInArrow(merge_all, schema).groupBy(by).applyInArrow(merge_all, schema)
