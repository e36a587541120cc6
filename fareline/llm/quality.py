"""A quality score for documents: a sparse ensemble of rules over text statistics.

Small trees are grown on a bounded sample of labelled documents, each on what
the trees before it got wrong. Every path in them is a rule, a conjunction of
limits on statistics. A lasso logistic regression weighs the rules and drops
most of them. What remains is compiled into one Spark column expression, so
scoring is a plain scan.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.scratch import saved

#: Labelled documents that the ensemble is fitted on, at most.
SAMPLE = 20_000
TREES, DEPTH, LEAF, PENALTY = 24, 3, 20, 0.002
KEPT_FROM = 0.3
STATISTICS = ("capitals", "signs", "digits", "distinct", "repeats", "word_length", "length")


class Limit(NamedTuple):
    """A statistic that is at most (or else above) a value."""

    statistic: int
    value: float
    at_most: bool


Rule = tuple[Limit, ...]


class Ensemble(NamedTuple):
    """Weighted rules and the weight that every document has."""

    base: float
    rules: list[tuple[float, Rule]]


def statistics() -> dict[str, Column]:
    """Statistics of the whole ``text`` and its ``words``; all are 0 for an empty text."""
    text = F.col("text")
    chars, size = F.char_length(text), F.size("words")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")

    repeats = F.size(F.filter("words", lambda w, i: (i > 0) & (F.get("words", i - 1) == w)))
    return {
        "capitals": share(F.regexp_count(text, F.lit(r"\p{Lu}")), chars),
        "signs": share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")), chars),
        "digits": share(F.regexp_count(text, F.lit("[0-9]")), chars),
        "distinct": share(F.size(F.array_distinct("words")), size),
        "repeats": share(repeats, size),
        "word_length": share(chars, size),
        "length": F.log1p(chars),
    }


def measured(documents: DataFrame, *kept: Column) -> DataFrame:
    """``doc_id`` and the statistics of each document, after the ``kept`` columns; a null text counts as empty."""
    rows = documents.select(*kept, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", r"\s+"), lambda w: w != ""))
    return rows.select(*rows.columns[: len(kept)], "doc_id", *[column.alias(name) for name, column in statistics().items()])


def holds(rule: Rule, values: np.ndarray) -> np.ndarray:
    """For each row of statistics, whether it satisfies the rule."""
    found = np.ones(len(values), dtype=bool)
    for limit in rule:
        found &= (values[:, limit.statistic] <= limit.value) == limit.at_most
    return found


def grown(values: np.ndarray, rest: np.ndarray, rule: Rule = ()) -> list[tuple[Rule, float]]:
    """The leaves of a tree for ``rest``: the path to each, and its mean. Splits lower the squared error most."""
    best = None
    for s in range(values.shape[1]) if len(rule) < DEPTH else ():
        order = np.argsort(values[:, s], kind="stable")
        column, sums = values[order, s], np.cumsum(rest[order])
        left = np.arange(1, len(rest))
        right = len(rest) - left
        gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / right
        gain[(column[1:] == column[:-1]) | (left < LEAF) | (right < LEAF)] = -np.inf
        if len(gain) and np.isfinite(top := gain.max()) and (best is None or top > best[0]):
            cut = int(np.argmax(gain))
            best = top, s, float((column[cut] + column[cut + 1]) / 2)
    if best is None:
        return [(rule, float(rest.mean()))]
    _, s, value = best
    low = values[:, s] <= value
    return grown(values[low], rest[low], (*rule, Limit(s, value, True))) + grown(values[~low], rest[~low], (*rule, Limit(s, value, False)))


def weighed(fires: np.ndarray, labels: np.ndarray, steps: int = 500) -> tuple[float, np.ndarray]:
    """Lasso logistic weights of the rules, by accelerated proximal steps; the base weight is free."""
    columns = np.column_stack([np.ones(len(labels)), fires]).astype(np.float64)
    rate = 4.0 / np.linalg.norm(columns.T @ columns / len(labels), 2)
    weights = ahead = np.zeros(columns.shape[1])
    speed = 1.0
    for _ in range(steps):
        slope = columns.T @ (1 / (1 + np.exp(-columns @ ahead)) - labels) / len(labels)
        step = ahead - rate * slope
        step[1:] = np.sign(step[1:]) * np.maximum(np.abs(step[1:]) - rate * PENALTY, 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = step + (speed - 1) / faster * (step - weights)
        weights, speed = step, faster
    return float(weights[0]), weights[1:]


def fitted(values: np.ndarray, labels: np.ndarray) -> Ensemble:
    """The rule ensemble for labelled statistics; without rows of both labels, a constant."""
    if len(set(labels.tolist())) < 2:
        return Ensemble(6.0 if len(labels) and labels[0] else -6.0 if len(labels) else 0.0, [])
    margin, rules = np.zeros(len(labels)), dict[Rule, None]()
    for _ in range(TREES):
        rest = labels - 1 / (1 + np.exp(-margin))
        for leaf, mean in grown(values, rest):
            margin += 2 * mean * holds(leaf, values)
            rules |= dict.fromkeys(leaf[:n] for n in range(1, len(leaf) + 1))
    found = list(rules)
    base, weights = weighed(np.column_stack([holds(r, values) for r in found]), labels)
    return Ensemble(base, [(float(w), r) for w, r in zip(weights, found, strict=True) if w])


def compiled(ensemble: Ensemble) -> Column:
    """The ensemble's score, 0 to 1, as an expression over the statistics."""
    total = F.lit(ensemble.base)
    for weight, rule in ensemble.rules:
        met = F.lit(True)
        for limit in rule:
            column = F.col(STATISTICS[limit.statistic])
            met = met & (column <= limit.value if limit.at_most else column > limit.value)
        total = total + F.when(met, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def is_held_out() -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned(measures: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Ensemble:
    """Fit the ensemble on at most ``sample`` labelled documents, chosen by a hash of their ids."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = (
        measures.where(~is_held_out()).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        .select(*STATISTICS, F.col("quality").cast("double"))
        .toPandas().to_numpy(dtype=np.float64)
    )
    return fitted(rows[:, :-1], rows[:, -1])


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's quality score, learned from ``labels`` (doc_id, quality 0 or 1).

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on),
    one row per row of ``documents`` (doc_id, text; other columns are ignored).
    A null text counts as empty. Without labels every score is 0.5.
    """
    measures = saved(measured(documents), "statistics")
    score = compiled(learned(measures, labels))
    return measures.select("doc_id", is_held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEPT_FROM).cast("int")
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the classifier learned from ``labels`` does not reject, each judged by its own text."""
    measures = saved(measured(documents, F.struct("*").alias("document")), "statistics")
    return measures.where(compiled(learned(measures, labels)) >= KEPT_FROM).select("document.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document."""
    return scored(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
