from __future__ import annotations

import random

from clinstar.llm import decontamination
from clinstar.llm.decontamination import drop_contaminated, find_overlaps

RNG = random.Random(11)
ITEM = [f"word{RNG.randrange(10**6)}" for _ in range(40)]


def noise(n: int) -> str:
    return " ".join(f"n{RNG.randrange(10**6)}" for _ in range(n))


def test_passages_with_replaced_words_are_found(spark, documents, odd_rows):
    replaced = [w if i % 8 else "other" for i, w in enumerate(ITEM)]
    rows = [
        (100, f"{noise(500)} {' '.join(ITEM)} {noise(500)}"),
        (101, f"{noise(50)} {' '.join(replaced).upper()}"),
        (102, " ".join(ITEM[10:26])),
        (103, " ".join(ITEM[:9]) + " " + noise(30)),
        (104, " ".join(sorted(ITEM))),
        (105, ", ".join(ITEM)),
    ]
    items = spark.createDataFrame([(1, " ".join(ITEM), "x"), (2, None, "x"), (3, "too short", "x"), (None, noise(20), "x")], "item_id long, text string, doc_id string")
    docs = documents([*odd_rows, *rows])
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_overlaps(docs, items).collect()}
    assert set(found) == {(100, 1), (101, 1), (102, 1), (105, 1)}
    assert found[100, 1] == (500, 40, 40) and found[102, 1] == (0, 16, 16)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 4


def test_scattered_replaced_words_hide_no_passage():
    for n_words in range(8, 41):
        item = ITEM[:n_words]
        index = decontamination.TestItems([(1, " ".join(item))])
        patterns = [{5, 8}, set(range(3, n_words, 5)), set(range(4, n_words, 5))]
        patterns += [set(RNG.sample(range(n_words), n_words // 5)) for _ in range(60)]
        for replaced in patterns:
            words = [b"other" if i in replaced else w.encode() for i, w in enumerate(item)]
            equal = sum(w != b"other" for w in words)
            if equal >= 0.8 * n_words:
                (found,) = index.overlaps([b"before"] * 9 + words + [b"after"] * 9)
                assert found[3] >= min(13, 0.8 * n_words) and found[3] >= 0.8 * found[2]
                assert found[3] == equal


def test_blocks_of_items_find_the_same(spark, documents, monkeypatch):
    items = [[f"i{k}w{j}" for j in range(20)] for k in range(12)]
    table = spark.createDataFrame([(k, " ".join(ws)) for k, ws in enumerate(items)], "item_id long, text string")
    docs = documents([(k, f"{noise(20)} {' '.join(ws)}") for k, ws in enumerate(items)])
    monkeypatch.setattr("clinstar.llm.decontamination.BLOCK_CHARS", 300)
    assert {(r.doc_id, r.item_id) for r in find_overlaps(docs, table).collect()} == {(k, k) for k in range(12)}


def test_empty_tables(spark, documents, odd_rows):
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert find_overlaps(documents(odd_rows), no_items).count() == 0
    assert drop_contaminated(documents(odd_rows), no_items).count() == len(odd_rows)
    assert drop_contaminated(documents([]), no_items).count() == 0
