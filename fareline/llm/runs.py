"""Periodic runs of words within a text, such as a line that is stated again and again.

Suffixes of a text that share their first words are united by falling length
of what they share, as in Kruskal's algorithm. Each class keeps its positions in
order. When two classes meet, positions that become neighbours start the same
words at the shortest distance; if that distance is no longer than what they
share, the words between them repeat at once, which is a run. Only suffixes that
share enough words for the shortest run are united, so an ordinary text costs
little more than hashing its words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.hashing import BYTE_VALUE, mix, prefix_sums, stretch_hashes, word_hashes
from fareline.llm.word_ids import portions

#: Words that a run has at least.
SHORTEST = 12
#: Positions of a class that one list holds, about.
_PART = 1024

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Run(NamedTuple):
    """A stretch of words in which each equals the one ``period`` words before it."""

    start: int
    length: int
    period: int


class Positions:
    """An ordered set of positions, in parts so that a large one takes new members quickly."""

    def __init__(self, first: int) -> None:
        self.parts, self.keys, self.size = {first // _PART: [first]}, [first // _PART], 1

    def __iter__(self) -> Iterator[int]:
        for key in self.keys:
            yield from self.parts[key]

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Add a position; returns its neighbours."""
        key = position // _PART
        self.size += 1
        part = self.parts.get(key)
        if part is None:
            insort(self.keys, key)
            part = self.parts[key] = []
        at = bisect_left(part, position)
        before = part[at - 1] if at else None
        after = part[at] if at < len(part) else None
        part.insert(at, position)
        if before is None or after is None:
            place = bisect_left(self.keys, key)
            if before is None and place:
                before = self.parts[self.keys[place - 1]][-1]
            if after is None and place + 1 < len(self.keys):
                after = self.parts[self.keys[place + 1]][0]
        return before, after


def sorted_suffixes(words: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The ``chosen`` positions in the order of the suffixes that start there, by doubling the words compared."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    width = 1
    while width < len(words):
        here = rank[chosen]
        if len(np.unique(here)) == len(chosen):
            break
        after = np.zeros(len(words), dtype=np.int64)
        after[:-width] = rank[width:] + 1
        rank = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1]
        width *= 2
    return chosen[np.argsort(rank[chosen], kind="stable")]


def shared_lengths(words: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``one`` and ``other`` share, by halving steps over hashes."""
    sums, shared = prefix_sums(words), np.zeros(len(one), dtype=np.int64)
    step = 1 << max(len(words) - 1, 0).bit_length()
    while step:
        ends = np.maximum(one, other) + shared + step
        rows = np.flatnonzero(ends <= len(words))
        a, b = one[rows] + shared[rows], other[rows] + shared[rows]
        shared[rows[stretch_hashes(sums, a, a + step) == stretch_hashes(sums, b, b + step)]] += step
        step //= 2
    return shared


def runs_of(words: np.ndarray, chosen: np.ndarray, shortest: int = SHORTEST) -> list[Run]:
    """All runs of ``shortest`` words or more in a text, by start and period.

    ``words`` has one hash per word; ``chosen`` holds at least the positions
    from which half of ``shortest`` words occur twice.
    """
    order = sorted_suffixes(words, chosen)
    shared = shared_lengths(words, order[:-1], order[1:])
    found: list[Run] = []
    class_of: dict[int, int] = {}
    sets: dict[int, Positions] = {}

    def root(position: int) -> int:
        top = position
        while (above := class_of.setdefault(top, top)) != top:
            top = above
        while position != top:
            class_of[position], position = top, class_of[position]
        return top

    edges = np.argsort(-shared, kind="stable")
    edges = edges[2 * shared[edges] >= shortest]
    for one, other, length in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist(), strict=True):
        large, small = root(one), root(other)
        for top in (large, small):
            if top not in sets:
                sets[top] = Positions(top)
        if sets[large].size < sets[small].size:
            large, small = small, large
        class_of[small] = large
        members = sets[large]
        pairs, ahead = [], (-1, None)
        for position in sets.pop(small):
            before, after = members.add(position)
            # Only members of different sets are new neighbours; a later one may still come between a position and the one after.
            pairs += [ahead] if ahead[1] is not None and ahead[1] < position else []
            pairs += [(before, position)] if before is not None and before != ahead[0] else []
            ahead = position, after
        for a, b in [*pairs, ahead]:
            # The first pair of a run is the one that the word before does not extend.
            if b is not None and b - a <= length and b - a + length >= shortest and (a == 0 or words[a - 1] != words[b - 1]):
                found.append(Run(a, b - a + length, b - a))
    return sorted(set(found), key=lambda run: (run.start, run.period))


def without_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run holds after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _suspects(words: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each text the positions from which ``width`` words occur again in it."""
    sizes = [len(w) for w in words]
    every = np.concatenate(words)
    text = np.repeat(np.arange(len(words)), sizes)
    if len(every) < width:
        return [np.empty(0, dtype=np.int64)] * len(words)
    sums = prefix_sums(every)
    starts = np.arange(len(every) - width + 1)
    starts = starts[text[starts] == text[starts + width - 1]]
    names = mix(stretch_hashes(sums, starts, starts + width) ^ text[starts].astype(np.uint64))
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    again = np.zeros(len(starts), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    ends = np.cumsum(sizes)
    chosen = starts[again]
    return [part - end + size for part, end, size in zip(np.split(chosen, np.searchsorted(chosen, ends[:-1])), ends, sizes, strict=True)]


def periodic_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The periodic runs of each text, and the text with each run cut to its first period.

    Words stand between ASCII white space and are compared byte by byte. A run
    has ``shortest`` words or more and at least two periods, is as long as its
    smallest period lasts, and has that period's length. Returns doc_id, runs
    (start word, length and period in words, by start and period) and collapsed
    (the words left, joined by one space), one row per row of ``documents``
    (doc_id, text; other columns are ignored). A null, empty or blank text has
    no runs and an empty collapsed text.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = [text.as_py() or b"" for text in batch.column("text")]
            hashes = [word_hashes(text, BYTE_VALUE) for text in texts]
            runs = [
                runs_of(words, chosen, shortest) if len(chosen) else []
                for words, chosen in zip(hashes, _suspects(hashes, -(-shortest // 2)), strict=True)
            ]
            left = [b" ".join(without_runs(text.split(), own) if own else text.split()) for text, own in zip(texts, runs, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[run._asdict() for run in own] for own in runs], pa.list_(pa.struct(
                    [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
                ))), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(found, SCHEMA)


def summary(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs`` the number of runs, the longest one, and digests of all runs and of the text left.

    Of equally long runs the first one counts, then the one with the smaller
    period. Without runs its four columns are null.
    """
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                           .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("longest", F.get(longest, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start", "longest.length", "longest.period",
        F.call_function("div", 1000 * F.col("longest.length"), F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
