"""Periodic runs against a comparison of every distance, on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from fareline.llm import runs

SCHEMA = "doc_id long, text string, runs string, collapsed long"


def all_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch by its smallest period, from comparing all words at all distances."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            inner = any(a <= start and a + n >= start + size and period % p == 0 for (a, p), n in found.items())
            if size >= max(shortest, 2 * period) and not inner:
                found[start, period] = size
            start = end + 1
    return sorted((start, size, period) for (start, period), size in found.items())


def collapsed(words: list[str], found: list[tuple[int, int, int]]) -> str:
    gone = {i for start, size, period in found for i in range(start + period, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_a_comparison_of_all_distances(spark):
    pick = random.Random(5)
    texts = {i: pick.choices("ab" if i % 3 else "abcdef", k=pick.randint(0, 90)) for i in range(150)}
    texts |= {200: ["x"] * 3000, 201: ["w", *"abcdefg" * 300, "end"], 202: list("abcdef" * 2), 203: list("abcdef" * 2)[:-1]}
    rows = [(i, " \n".join(words), "k", i) for i, words in texts.items()]
    odd = [(300, None, None, None), (301, "", "", 0), (302, " \t ", "", 0), (None, "a " * 20, "", 0), rows[5]]
    found = runs.periodic_runs(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) + len(odd)
    for i, words in texts.items():
        expected = all_runs(words, runs.SHORTEST)
        assert [tuple(r) for r in by_id[i].runs] == expected, words
        assert by_id[i].collapsed == collapsed(words, expected)
    assert by_id[202].collapsed == "a b c d e f" and not by_id[203].runs
    assert all(by_id[i].runs == [] and by_id[i].collapsed == "" for i in (300, 301, 302))
    assert by_id[None].collapsed == "a"
    assert runs.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_of_a_long_text_are_found_across_parts():
    words = np.random.default_rng(3).integers(0, 2**63, 200_000).astype(np.uint64)
    words[50_000:170_000] = np.tile(words[50_000:80_000], 4)
    chosen = np.arange(50_000, 170_000)
    assert runs.runs_of(words, chosen) == [(50_000, 120_000, 30_000)]


def test_summary_names_the_longest_run(spark):
    text = " ".join(["a", *"xyz" * 4, "b", *"uv" * 7, "c"])
    row = runs.summary(runs.periodic_runs(spark.createDataFrame([(1, text), (2, "one")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 2, 14, 14, 2, 7000) and row[1][:6] == (2, 0, None, None, None, None)
