from __future__ import annotations

import re
from collections import defaultdict

from clinstar.llm.line_quality import judge_documents, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    covered = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_a_plain_count(documents, odd_rows):
    texts = ["a b c d e f g a b c d e f g h i j k", "x x x x x x x", "one\n\ntwo # $\none\n one\n", "a b c d e", "a\x0bb\x0cc\rd e f g h i j k"]
    rows = [*odd_rows, *((100 + i, t, None, "") for i, t in enumerate(texts))]
    expected = sorted(((i, *plain_measures(t)) for i, t, *_ in rows), key=str)
    found = judge_documents(documents(rows)).drop("kept", "n_boilerplate_words").collect()
    assert sorted(map(tuple, found), key=str) == expected


def test_boilerplate_of_a_host_depletes_documents(documents):
    own = "document {0} tells story {0} in words that no other page of this host has {0}"
    menu = "home news sport weather travel culture money science health video live"
    rows = [(i, f"{own.format('x' * (i + 1))}\n{menu}", None, "a.example") for i in range(40)]
    rows += [(100, menu, None, "a.example"), (101, menu, None, "b.example"), (102, menu, None, None)]
    verdict = {r.doc_id: (r.kept, r.n_boilerplate_words) for r in judge_documents(documents(rows)).collect()}
    assert all(verdict[i] == (True, 11) for i in range(40))
    assert verdict[100] == (False, 11) and verdict[101] == verdict[102] == (True, 0)


def test_kept_documents_lose_the_boilerplate_of_their_host(documents):
    menu = "Home News 1 Sport"
    own = [f"page {'x' * (i + 1)} tells\n\n  a story in words that no other page here has {'y' * (i + 1)}" for i in range(40)]
    rows = [(i, f"{menu}\n{text}\n{menu.lower()} ", None, "a.example") for i, text in enumerate(own)]
    rows += [(100, f"{menu}\n{own[0]}", None, "b.example"), (101, f"{menu}\n{own[0]}", None, None), (0, "too short", None, "a.example")]
    found = sorted((r.doc_id, r.text) for r in keep_good_documents(documents(rows)).collect())
    assert found == [*enumerate(own), (100, f"{menu}\n{own[0]}"), (101, f"{menu}\n{own[0]}")]


def test_copies_of_one_text_are_not_boilerplate(documents):
    text = "this one text of twelve words came in many copies from its host"
    rows = [(i, text, None, "a.example") for i in range(60)]
    docs = documents(rows)
    assert keep_good_documents(docs).count() == 60
    assert keep_good_documents(docs).columns == docs.columns


def test_empty_table(documents):
    assert judge_documents(documents([])).count() == 0
    assert keep_good_documents(documents([])).count() == 0
