from __future__ import annotations

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clinstar.llm.byte_bpe import SPLIT_PATTERN, PieceEncoder, cut, decode_documents, default_ranks_path, encode_documents, load_ranks, stitch

RANKS = load_ranks(default_ranks_path())
ENCODER = PieceEncoder(RANKS)
PLAIN = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


def plain_ids(text: str) -> bytes:
    return np.array(PLAIN.encode_ordinary(text), "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab 1'sé\n\t!　\U0001f600"), max_size=200), st.integers(9, 30), st.integers(1, 12))
def test_stitched_chunks_equal_the_whole(text, chunk, overlap):
    parts = [(start, part, *ENCODER.encode_with_ends(part)) for start, part in cut(text, chunk, overlap)]
    assert (stitch(ENCODER, parts) if parts else b"") == plain_ids(text)


def test_round_trip_of_odd_documents(documents, odd_rows):
    rows = [*odd_rows, (70, "don't stop 123 " * 9_000), (71, " " * 70_000 + "end")]
    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    found = decode_documents(encode_documents(documents(rows))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.ids) == plain_ids(texts[row.doc_id])
        assert row.n_tokens == len(row.ids) // 4
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert decode_documents(encode_documents(documents([]))).count() == 0
