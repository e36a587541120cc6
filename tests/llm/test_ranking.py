"""Ranked search against scores of every document, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fareline.llm import ranking

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def counts(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").encode().translate(LOWER)))


def expected(documents: list[tuple], queries: dict, k: int) -> set[tuple]:
    """The best documents of each query by the formula, over all documents."""
    found = [(i, counts(t)) for i, t in documents if i is not None]
    holders = Counter(t for _, c in found for t in c)
    n, every = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    out = set()
    for item, text in queries.items():
        scores: dict[int, int] = {}
        for i, c in found:
            length = 25 + 75 * c.total() * n // every
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t, times in counts(text).items() if c[t]
            )
            scores[i] = max(score, scores.get(i, 0))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block", [1024, 7])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK", block)
    monkeypatch.setattr(ranking, "QUERIES", 9)
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdé9", k=pick.randint(1, 4))) for _ in range(500)]
    rare = [1 / (i + 1) for i in range(500)]
    documents = [(i, " ".join(pick.choices(words, rare, k=pick.choice([1, 5, 40, 300])))) for i in range(400)]
    documents += [(500, None), (501, ""), (502, " -- ! "), (503, "x" * 5000), (504, " ".join(words) * 40), documents[3], (7, words[450]), (None, words[450])]
    queries = {i: " ".join(pick.choices(words, k=pick.randint(1, 30))) for i in range(30)}
    queries |= {40: None, 41: "", 42: "UNKNOWN words", 43: documents[5][1].upper().replace("É", "é"), 44: words[450] + "," + words[450]}
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in documents], "doc_id long, text string, terms string, item_id long").repartition(3)
    asked = spark.createDataFrame([*((i, t, i) for i, t in queries.items()), (None, "a", 0), (3, queries[3], 3)], "item_id long, text string, doc_id long")
    found = {(r.item_id, r["rank"], r.doc_id, r.score) for r in ranking.search(docs, asked, 6).collect()}
    assert found == expected(documents, queries, 6) and len(found) > 150


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.search(docs.where("doc_id < 0"), asked).count() == 0
    assert ranking.search(docs, asked.where("item_id < 0")).count() == 0
