"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in at most two bits are linked, and linked documents form
groups. Close pairs are found through blocks: a fingerprint is cut into four
16-bit pieces, and two fingerprints with at most two differing bits agree in
at least two of the pieces, so joining on every choice of two pieces finds all
close pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.components import connected_components
from clinstar.llm.storage import staged

MAX_BITS = 2
"""Most bits in which the fingerprints of near duplicates differ."""

SHINGLE_WORDS = 3
HASH_SEED = 42
DENSE_BLOCK = 64
"""Fingerprints in a block above which its pairs are found through midpoints."""

_PIECES = MAX_BITS + 2
_PIECE_BITS = 64 // _PIECES
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, unsigned.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space; shingles are all runs of ``shingle_words`` words, repeats included
    (a shorter text is one shingle). A bit is set if it is set in the XXH64 of
    over half the shingles. Null and wordless texts give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _SLICE):
        end = min(start + _SLICE, total)
        runs = zip(*(words[start + i : end + i] for i in range(width)))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64, end - start
        )
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of ``text`` as a signed 64-bit ``fp``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fp long"
    )


def _blocks(fps: DataFrame) -> DataFrame:
    """One row per fingerprint and choice of two of its pieces."""
    masks = []
    piece = (1 << _PIECE_BITS) - 1
    for chosen in combinations(range(_PIECES), 2):
        mask = sum(piece << (_PIECE_BITS * i) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.struct(F.lit(m).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for m in masks))
    return fps.select("fp", F.explode(keys).alias("k")).select("k.mask", "k.key", "fp")


def close_pairs(fps: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within two bits.

    Blocks of up to ``DENSE_BLOCK`` fingerprints are joined with themselves
    and their pairs verified. A denser block would give very many pairs; its
    fingerprints are linked through midpoints instead: two fingerprints are
    within two bits exactly if flipping at most one bit of each can give the
    same value. A midpoint has at most 65 fingerprints, so no group grows
    with the data, and every link is kept up to connection.
    """
    blocks = staged(_blocks(fps), "fingerprint-blocks")
    sizes = blocks.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    sizes = staged(sizes, "fingerprint-block-sizes")
    sparse = blocks.join(sizes.where(F.col("n") <= DENSE_BLOCK).select("mask", "key"), ["mask", "key"], "left_semi")
    pairs = (
        sparse.withColumnRenamed("fp", "a")
        .join(sparse.withColumnRenamed("fp", "b"), ["mask", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
        .select("a", "b")
    )
    dense = blocks.join(sizes.where(F.col("n") > DENSE_BLOCK).select("mask", "key"), ["mask", "key"], "left_semi")
    flips = [0] + [1 << i for i in range(63)] + [-(1 << 63)]
    midpoints = F.array(*(F.col("fp").bitwiseXOR(F.lit(f)) for f in flips))
    hubs = (
        dense.select("fp")
        .distinct()
        .select("fp", F.explode(midpoints).alias("midpoint"))
        .groupBy("midpoint")
        .agg(F.collect_set("fp").alias("fps"))
        .where(F.size("fps") > 1)
    )
    through = hubs.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b")
    return pairs.unionByName(through)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fp`` (the fingerprint as a signed
    integer) and ``component_id``, the smallest ``doc_id`` reachable through
    links, the document's own included. Exact copies share a fingerprint and
    therefore a group; null, empty and wordless texts all have fingerprint 0
    and form a group. A null ``doc_id`` is never the smallest unless the whole
    group has none. An empty table gives an empty result.
    """
    docs = staged(with_fingerprints(docs, shingle_words), "fingerprints")
    first = staged(docs.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    parts = connected_components(close_pairs(first.select("fp"))).withColumnRenamed("node", "fp")
    rooted = first.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = rooted.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return docs.join(staged(groups, "fingerprint-groups"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group.

    All columns are kept. Of rows that repeat a ``doc_id`` one stays. Rows
    without a ``doc_id`` cannot be told apart by a decision and all stay.
    """
    groups = near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle_words)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where(F.col("doc_id").isNull()))
