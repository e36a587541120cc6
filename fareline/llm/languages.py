"""The language of texts, also where it changes within one.

Each word gets a score per language from its letter groups, which are counted
over a sample of labelled documents. The script a word is written in rules out
languages that don't use it. The best labelling of a text's words is found by
the Viterbi algorithm, in which a change of language costs a fixed penalty, so
single odd words don't split a text but sentences in another language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.quality import is_held_out
from fareline.llm.word_ids import Words, portions

#: Labelled documents of each language that are learned from, at most.
SAMPLE = 2000
#: Letter groups are counted in so many buckets; groups have 2 to 4 bytes.
BUCKETS, GROUPS = 1 << 16, (2, 3, 4)
#: What a change of language costs, and the most that one word can say for or against a language.
PENALTY, MOST = 12.0, 4.0
#: Share of a language's words from which it is known to use a script.
USED = 0.01
UNKNOWN = "und"

#: First code points of the scripts' ranges; a range ends where the next one starts. Signs shared by scripts are "".
SCRIPTS = (
    (0x0000, ""), (0x0041, "Latin"), (0x0250, ""), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0780, ""), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, ""), (0x1780, "Khmer"), (0x1800, ""), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, ""), (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""),
)
NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([NAMES.index(name) for _, name in SCRIPTS])
#: Bytes as letters in lower case; all that is no letter is a space.
_LETTER = np.full(256, 32, dtype=np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)


class Model(NamedTuple):
    """Known languages, the weight of each letter group for each of them, and the scripts that each uses."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def at_words(raw: np.ndarray) -> np.ndarray:
    """Where a letter follows what is none."""
    letters = _LETTER[raw] != 32
    return letters & ~np.append(False, letters[:-1])


def groups(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all letter groups of each word, one after the other, and each group's word."""
    gap = max(GROUPS)
    raw = _LETTER[np.frombuffer(b" " + (b" " * gap).join(words) + b" " * gap, dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), np.fromiter((len(w) + gap for w in words), dtype=np.int64, count=len(words)))
    letters = raw != 32
    # Groups start in a word or at the space before it.
    starts = np.flatnonzero(letters[:-gap] | letters[1 : 1 - gap])
    value, found = np.zeros(len(starts), dtype=np.uint64), []
    for i in range(gap):
        value |= raw[starts + i].astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in GROUPS:
            found.append((value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)) >> np.uint64(48))
    return np.concatenate(found).astype(np.int64), np.tile(owner[starts], len(GROUPS))


def scripts(words: list[bytes]) -> np.ndarray:
    """The number in NAMES of the script of each word's first letter."""
    lead = np.array([w[:4].ljust(4, b"\0") for w in words], dtype="S4").view(np.uint8).reshape(-1, 4).astype(np.int64)
    first, second, third = lead[:, 0], lead[:, 1] & 63, lead[:, 2] & 63
    point = np.where(first < 0xC0, first, np.where(first < 0xE0, (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third))
    # Letters beyond the basic plane are Han, or too rare to tell anything.
    point = np.where(first >= 0xF0, 0x3400, point)
    return _SCRIPT[np.searchsorted(_STARTS, point, side="right") - 1]


def learned(documents: DataFrame, sample: int = SAMPLE) -> Model:
    """Letter groups and scripts per language, from up to ``sample`` documents each, chosen by a hash of their ids.

    ``documents`` needs doc_id, text and lang; rows that lack one are passed
    over. What reaches the driver is bounded by the buckets and languages.
    """
    usable = documents.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
    texts = usable.join(chosen.select("doc_id", "lang").distinct(), ["doc_id", "lang"], "left_semi")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for name in sorted(set(names)):
                words = Words([t for t, own in zip(batch.column("text").to_pylist(), names, strict=True) if own == name], at_words)
                distinct = words.distinct(np.arange(len(words.hashes)))
                times = np.bincount(words.numbers, minlength=len(distinct))
                buckets, owner = groups(distinct)
                # The scripts' counts follow the buckets.
                places = np.concatenate([buckets, BUCKETS + scripts(distinct)])
                total = np.bincount(places, np.concatenate([times[owner], times])).astype(np.int64)
                kept = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(kept), pa.string()), pa.array(kept), pa.array(total[kept])], ["lang", "place", "n"])

    rows = (
        texts.select("lang", F.col("text").cast("binary").alias("text"))
        .mapInArrow(counted, "lang string, place long, n long")
        .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS + len(NAMES), len(languages)))
    counts[rows["place"].to_numpy(dtype=np.int64), np.searchsorted(languages, rows["lang"])] = rows["n"]
    likely = np.log((counts[:BUCKETS] + 0.5) / (counts[:BUCKETS].sum(axis=0) + 0.5 * BUCKETS))
    used = counts[BUCKETS:] > USED * counts[BUCKETS:].sum(axis=0)
    used[NAMES.index("")] = True
    weights = likely - likely.mean(axis=1, keepdims=True) if languages else likely
    return Model(languages, (weights / len(GROUPS)).astype(np.float32), used)


def word_scores(words: list[bytes], model: Model) -> np.ndarray:
    """What each word says for each language, at most MOST either way; 0 if it has no letter, or its script is no language's."""
    buckets, owner = groups(words)
    scores = np.column_stack([
        np.bincount(owner, model.weights[buckets, i], minlength=len(words)) for i in range(len(model.languages))
    ]).clip(-MOST, MOST)
    candidates = model.scripts[scripts(words)]
    return np.where(candidates | ~candidates.any(axis=1, keepdims=True), scores, -MOST).astype(np.float32)


def best_labels(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The labels of each text's words with the highest total score less the penalties.

    ``bounds`` has the first word of each text. The texts take their steps
    together: rows are laid out by place in the text, longest texts first.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    active = len(sizes) - np.searchsorted(falling[::-1], np.arange(falling[0] if len(falling) else 0), side="right")
    edges = np.concatenate([[0], np.cumsum(active)])
    within = np.arange(bounds[-1] - bounds[0]) - np.repeat(bounds[:-1] - bounds[0], sizes)
    rank = np.empty(len(sizes), dtype=np.int64)
    rank[order] = np.arange(len(sizes))
    place = edges[within] + np.repeat(rank, sizes)
    laid = np.empty_like(scores)
    laid[place] = scores
    value = np.zeros((len(sizes), scores.shape[1]), dtype=np.float32)
    came, stayed = np.empty(len(scores), dtype=np.int16), np.empty(scores.shape, dtype=bool)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        now = value[: b - a]
        best = now.argmax(axis=1)
        now -= now[np.arange(b - a), best][:, None]
        came[a:b] = best
        np.greater_equal(now, -PENALTY, out=stayed[a:b])
        np.maximum(now, -PENALTY, out=now)
        now += laid[a:b]
    state, labels = value.argmax(axis=1), np.empty(len(scores), dtype=np.int64)
    for a, b in zip(edges[-2::-1].tolist(), edges[:0:-1].tolist(), strict=True):
        now = labels[a:b] = state[: b - a]
        state[: b - a] = np.where(stayed[np.arange(a, b), now], now, came[a:b])
    return labels[place]


def _has_letter(word: bytes) -> bool:
    return any(97 <= b | 32 <= 122 for b in word) or any(c.isalpha() for c in word.decode("utf-8", errors="ignore"))


def languages(documents: DataFrame, model: Model) -> DataFrame:
    """The language of each text, and the spans of it in which one language is used.

    Returns doc_id, lang (the language with most of the text), score (its share
    of the words' bytes, 0 to 1) and spans (first byte, byte after the last one
    and lang, in order, from the first word on), one row per row of
    ``documents`` (doc_id, text; other columns are ignored). A text that is null
    or has no letter has lang "und", score 0 and no spans, as has every text if
    the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in portions(batches):
            # A text's first piece, before any letter, counts as its first word.
            words = Words([text.as_py() or b" " for text in batch.column("text")], at_words)
            distinct = words.distinct(np.arange(len(words.hashes)))
            letters = np.fromiter(map(_has_letter, distinct), dtype=bool, count=len(distinct))[words.numbers]
            texts = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            named = np.bincount(texts, letters, minlength=batch.num_rows) > 0
            if not known.languages:
                named[:] = False
                labels = np.zeros(len(texts), dtype=np.int64)
            else:
                labels = best_labels(word_scores(distinct, known)[words.numbers], words.bounds)
            sizes = np.diff(words.starts) * letters
            n = max(len(known.languages), 1)
            shares = np.bincount(texts * n + labels, sizes, minlength=batch.num_rows * n).reshape(-1, n)
            top = shares.argmax(axis=1)
            score = np.where(named, shares[np.arange(len(top)), top] / np.maximum(shares.sum(axis=1), 1), 0.0)
            # A span starts with a text or where the label changes.
            starts = np.flatnonzero((np.diff(texts, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            ends = np.append(starts[1:], len(texts))
            kept = named[texts[starts]]
            starts, ends = starts[kept], ends[kept]
            own = texts[starts]
            first = words.starts[words.bounds[:-1]][own]
            names = np.array([*known.languages, UNKNOWN], dtype=object)
            spans = pa.StructArray.from_arrays(
                [pa.array(words.starts[starts] - first), pa.array(words.starts[ends] - first), pa.array(names[labels[starts]], pa.string())],
                ["first", "end", "lang"],
            )
            offsets = np.searchsorted(own, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(named, top, -1)], pa.string()), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(offsets), spans)],
                ["doc_id", "lang", "score", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        found, "doc_id long, lang string, score double, spans array<struct<first: long, end: long, lang: string>>"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = learned(documents.where(~is_held_out()))
    return languages(documents, model).select("doc_id", is_held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score")
