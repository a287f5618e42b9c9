"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

A text is split into pieces by the vocabulary's pattern and each piece is
encoded by itself. Long texts are cut into overlapping chunks that different
tasks split in parallel. A chunk may start inside a piece, so its first piece
ends can be wrong; as soon as two neighbours agree on one piece end inside
their overlap they agree from there on, and the chunks are stitched at that
point.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's training text was split into pieces."""

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10

_LOOKAHEAD = 8
_CACHED_PIECES = 400_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, space, id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    """The multilingual rank file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class PieceEncoder(dict):
    """Encodes texts; ids are little-endian unsigned 32-bit integers.

    As a dictionary it keeps the ids of pieces met in texts whose piece ends
    are needed.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.ranks = ranks

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """Built at first use: stitching seldom encodes anything."""
        return tiktoken.Encoding(
            "pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), dtype="<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()

    def encode_with_ends(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The ids, each piece's end in the text, and the ids' length up to there."""
        if len(self) > _CACHED_PIECES:
            self.clear()
        pieces = self.pattern.findall(text)
        ids = [self[p] for p in pieces]
        return b"".join(ids), np.cumsum([len(p) for p in pieces]), np.cumsum([len(i) for i in ids])


def cut(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[tuple[int, str]]:
    """Starts and texts of chunks; each reaches ``overlap`` characters into the next."""
    for start in range(0, len(text), chunk):
        yield start, text[start : start + chunk + overlap]
        if start + chunk + overlap >= len(text):
            return


def stitch(encoder: PieceEncoder, chunks: list[tuple[int, str, bytes, np.ndarray, np.ndarray]]) -> bytes:
    """Join encoded chunks of one text, given in order as (start, text, ids, ends, sizes).

    If two neighbours share no piece end (one piece covers the overlap), their
    texts are joined and encoded again.
    """
    out: list[bytes] = []
    start, text, ids, ends, sizes = chunks[0]
    done = 0
    for nxt in chunks[1:]:
        n_start, n_text, n_ids, n_ends, n_sizes = nxt
        # The last characters of a chunk may belong to a piece that goes on.
        sure = ends[ends <= len(text) - _LOOKAHEAD] + start
        common = np.intersect1d(sure, n_ends + n_start, assume_unique=True)
        common = common[common > n_start]
        if common.size:
            at = common[0]
            out.append(ids[done : sizes[np.searchsorted(ends, at - start)]])
            start, text, ids, ends, sizes = nxt
            done = sizes[np.searchsorted(ends, at - start)]
        else:
            kept = int(ends[np.searchsorted(sizes, done)]) if done else 0
            text = text[kept:] + n_text[start + len(text) - n_start :]
            start += kept
            ids, ends, sizes = encoder.encode_with_ends(text)
            done = 0
    out.append(ids[done:])
    return b"".join(out)


def _encode_whole(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(ranks)
        for batch in batches:
            ids = pa.array([encoder.encode(t.as_py()) for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id long, ids binary")


def _encode_in_chunks(docs: DataFrame, ranks: dict[bytes, int], chunk: int, overlap: int) -> DataFrame:
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text in zip(*(batch[c] for c in ("doc_id", "row", "text"))):
                for start, part in cut(text.as_py(), chunk, overlap):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id.as_py()], pa.int64()), pa.array([row.as_py()]), pa.array([start]), pa.array([part])],
                        ["doc_id", "row", "start", "part"],
                    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(ranks)
        for batch in batches:
            found = [encoder.encode_with_ends(p.as_py()) for p in batch["part"]]
            columns = [pa.array([f[0] for f in found], pa.binary())]
            columns += [pa.array([f[i].astype("<i8").tobytes() for f in found], pa.binary()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "ids", "ends", "sizes"])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("start")
        chunks = [
            (s, p, i, np.frombuffer(e, "<i8"), np.frombuffer(z, "<i8"))
            for s, p, i, e, z in zip(group.start, group.part, group.ids, group.ends, group.sizes)
        ]
        ids = stitch(PieceEncoder(ranks), chunks)
        return pd.DataFrame({"doc_id": group.doc_id.iloc[:1].astype("Int64"), "ids": [ids]})

    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        cut_up, "doc_id long, row long, start long, part string"
    )
    encoded = parts.repartition("row", "start").mapInArrow(
        encode, "doc_id long, row long, start long, part string, ids binary, ends binary, sizes binary"
    )
    return encoded.groupBy("row").applyInPandas(join, "doc_id long, ids binary")


def encode_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_tokens`` and ``ids``, the ids as
    little-endian unsigned 32-bit integers. Null and empty texts have no ids.
    Texts over ``chunk_chars`` are encoded in overlapping chunks.
    """
    ranks = load_ranks(ranks_path or default_ranks_path())
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    is_long = F.length("text") > chunk_chars
    whole = _encode_whole(docs.where(~is_long), ranks)
    chunked = _encode_in_chunks(docs.where(is_long), ranks, chunk_chars, overlap_chars)
    return whole.unionByName(chunked).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The bytes that ``ids`` stand for, as ``decoded`` beside the given columns.

    Tokens can end inside a character, so the bytes of all tokens are joined
    before anyone reads them as text. A null ``ids`` gives null; a column
    ``decoded`` already there is replaced.
    """
    tokens = {rank: token for token, rank in load_ranks(ranks_path or default_ranks_path()).items()}
    table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (i.as_py() for i in batch["ids"])
            decoded = [None if i is None else b"".join(map(table.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in texts]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(run, schema)
