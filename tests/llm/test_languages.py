"""Languages of texts on held-out texts, made up for the tests from a few letters per language."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from fareline.llm import languages as L

PICK = random.Random(8)
SYLLABLES = {"aa": "ta ro mi sen ka".split(), "bb": "schu ver ung keit än".split(), "cc": "при вет мир да но".split()}


def text(lang: str, n: int) -> str:
    return " ".join("".join(PICK.choices(SYLLABLES[lang], k=PICK.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(lang, 60), lang, i) for i, lang in enumerate("aa bb cc".split() * 40)]
    rows += [(500, "x", None, 0), (501, None, "aa", 0), (None, "y", "aa", 0), rows[0]]
    return L.learned(spark.createDataFrame(rows, "doc_id long, text string, lang string, score long"))


def test_languages_and_spans(spark, model):
    first, second = text("aa", 40), text("bb", 25)
    texts = {
        **{i: text(lang, 12) for i, lang in enumerate("aa bb cc".split() * 20)},
        100: None, 101: "", 102: " 12 — … !", 103: first + ". " + second, 104: text("cc", 1), 105: "漢字", 106: text("aa", 30_000), 107: text("aa", 20) + " ung " + text("aa", 20),
    }
    rows = [(i, t, "aa", 0.5) for i, t in texts.items()]
    found = L.languages(spark.createDataFrame([*rows, rows[3], (None, first, None, None)], "doc_id long, text string, lang string, score double").repartition(3), model)
    assert found.count() == len(rows) + 2
    by_id = {r.doc_id: r for r in found.collect()}
    assert all(by_id[i].lang == lang for i, lang in enumerate("aa bb cc".split() * 20))
    assert all((by_id[i].lang, by_id[i].score, by_id[i].spans) == ("und", 0.0, []) for i in (100, 101, 102))
    assert [tuple(s) for s in by_id[103].spans] == [(0, len(first) + 2, "aa"), (len(first) + 2, len((first + ". " + second).encode()), "bb")]
    assert by_id[103].lang == "aa" and 0.5 < by_id[103].score < 1
    assert by_id[104].lang == "cc" and by_id[105].lang in model.languages and by_id[106].score == 1
    assert len(by_id[107].spans) == 1 and by_id[None].lang == "aa"


def test_without_labels_or_rows(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    empty = L.learned(none)
    assert L.languages(none, model).count() == 0
    assert [r.lang for r in L.languages(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), empty).collect()] == ["und"]


def test_labels_have_the_highest_total_of_all_labellings():
    random_scores = np.random.default_rng(2).normal(0, 9, (30, 3)).astype(np.float32)
    bounds = np.array([0, 6, 6, 7, 15, 23, 30])
    found = L.best_labels(random_scores, bounds)

    def total(scores, labels):
        return sum(s[i] for s, i in zip(scores, labels, strict=True)) - L.PENALTY * sum(a != b for a, b in itertools.pairwise(labels))

    for a, b in itertools.pairwise(bounds.tolist()):
        best = max((total(random_scores[a:b], labels) for labels in itertools.product(range(3), repeat=b - a)), default=0)
        assert total(random_scores[a:b], found[a:b]) == pytest.approx(best, abs=1e-3)
