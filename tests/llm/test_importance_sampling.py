from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from clinstar.llm.importance_sampling import draw_documents, text_features

SCHEMA = "doc_id long, text string, score string, rank int, place int, short int, weight int"


def features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(docs: list[tuple], target: list[str | None]) -> dict:
    """The same draw with one dictionary of counts."""
    source, wanted = (Counter(f for t in texts for f in features(t)) for texts in ([t for _, t in docs], target))
    s, t = sum(source.values()), sum(wanted.values())
    result = {}
    for doc_id, text in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * (s + 10_000) / ((source[f] + 1) * (t + 10_000)))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        result[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    # Twenty words have 39 features.
    enough = sorted((-r[2], i) for i, r in result.items() if r[0] >= 39)
    for rank, (_, doc_id) in enumerate(enough[: 25 * len(enough) // 100], 1):
        result[doc_id][3] = rank
    return result


def test_draw_equals_a_plain_version(spark, small_dir):
    docs, benchmark = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("documents", "benchmark"))
    expected = plain_draw([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in benchmark.collect()])
    found = draw_documents(docs.repartition(7), benchmark).collect()
    assert {r.doc_id: [r.n_features, r.weight, r["score"], r["rank"]] for r in found} == expected
    assert sum(r["rank"] is not None for r in found) > 20


def test_runs_of_words_stay_within_their_text():
    texts = [b"a b", b"", b"c", b"--", b"d e f"]
    owner, bucket, words = text_features(texts, 1 << 32, longest_run=3)
    expected = [(0, b"a"), (0, b"b"), (2, b"c"), (4, b"d"), (4, b"e"), (4, b"f"), (0, b"a b"), (4, b"d e"), (4, b"e f"), (4, b"d e f")]
    assert list(zip(owner, bucket)) == [(i, zlib.crc32(f)) for i, f in expected]
    assert words.tolist() == [2, 0, 1, 0, 3]


def test_odd_documents(spark, odd_rows):
    docs = [(r[0], r[1]) for r in odd_rows]
    df = spark.createDataFrame([(*d, "x", 1, 1, 1, 1) for d in docs], SCHEMA)
    target = spark.createDataFrame([(None,), ("",), ("word of the target",)], "text string")
    found = draw_documents(df, target).collect()
    assert len(found) == len(docs)
    assert {(r.n_features, r.weight) for r in found if r.doc_id in (0, 1, 2)} == {(0, 0)}
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 2 * 25 // 100 + 1))
    assert draw_documents(df, target.limit(0)).count() == len(docs)
    assert draw_documents(df.limit(0), target).count() == 0


def test_drawn_documents_resemble_the_target(spark):
    """Texts are made up: half of the documents use the target's words.

    Their weights are about 1,700 higher, so each is exp(1.7), over five times, as likely to be drawn.
    """
    random = np.random.default_rng(1)
    wanted, other = ([f"{p}{i}" for i in range(50)] for p in "wo")
    docs = [(i, " ".join(random.choice(wanted if i % 2 else other, 40))) for i in range(400)]
    df = spark.createDataFrame([(*d, "x", 1, 1, 1, 1) for d in docs], SCHEMA)
    target = spark.createDataFrame([(" ".join(random.choice(wanted, 1000)),)], "text string")
    drawn = [r.doc_id % 2 for r in draw_documents(df, target).where("rank is not null").collect()]
    assert len(drawn) == 100 and 75 < sum(drawn) < 95
