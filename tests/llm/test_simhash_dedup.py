from __future__ import annotations

import random
import re

import xxhash

from clinstar.llm.components import connected_components
from clinstar.llm.simhash_dedup import DENSE_BLOCK, close_pairs, fingerprint, keep_one_of_each_group, near_duplicates


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps: dict[int, int], bits: int = 2) -> dict[int, int]:
    """Smallest key reachable from each key, by comparing all pairs."""
    group = {k: k for k in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_fingerprints_follow_their_definition():
    rng = random.Random(5)
    texts = [None, "", " ", "One", "one two", "Ünïcode TEXT é", *(" ".join(rng.choices("abcDEF", k=n)) for n in (3, 4, 50, 700))]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    # A crowd that shares most pieces, chains of near values, and unrelated values.
    crowd = [centre ^ rng.getrandbits(12) for _ in range(3 * DENSE_BLOCK)]
    chain = [rng.getrandbits(64)]
    for _ in range(20):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = sorted({*crowd, *chain, *(rng.getrandbits(64) for _ in range(100)), 0, (1 << 64) - 1, 1 << 63})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = {r.node: r.component for r in connected_components(close_pairs(fps)).collect()}
    expected = plain_groups({s: s & ((1 << 64) - 1) for s in signed})
    assert {s: found.get(s, s) for s in signed} == expected


def test_groups_of_odd_documents(spark, documents, odd_rows):
    copies = [(100, "the same words stand here"), (50, "the same words stand here")]
    rows = {(r.doc_id, r.component_id) for r in near_duplicates(documents([*odd_rows, *copies])).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 3), (50, 50), (100, 50)} <= rows
    assert near_duplicates(documents([*odd_rows, *copies])).count() == len(odd_rows) + 2
    assert near_duplicates(documents([])).count() == 0


def test_one_document_of_each_group_stays(documents, odd_rows):
    docs = documents([*odd_rows, (50, "the same words stand here"), (40, "the same words stand here")])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 40, None} <= set(ids) and not {1, 2, 50} & set(ids)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 1), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
