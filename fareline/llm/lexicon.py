"""A minimal acyclic transducer from words to numbers.

States that accept the same endings are one state, so words share suffixes as
well as prefixes. Each transition adds an output; along a word they sum to its
rank in byte order, which indexes the word's token ids. All arrays lie in one
file that tasks map into memory, and many words are looked up at once.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np

from fareline.llm.word_ids import Ragged, ragged


class Lexicon:
    """A compiled lexicon, over an array that may be mapped from a file."""

    def __init__(self, data: np.ndarray) -> None:
        sizes = data[1 : 1 + int(data[0])]
        parts = np.split(data[1 + len(sizes) :], np.cumsum(sizes)[:-1])
        self.keys, self.targets, self.outputs, self.final, self.ids, self.bounds, top = parts
        self.start, self.longest = int(top[0]), int(top[1])

    @staticmethod
    def compiled(entries: dict[bytes, list[int]]) -> np.ndarray:
        """The array of a lexicon of the given words and their ids."""
        found = sorted(entries)
        states: dict[tuple, int] = {}
        edges: list[tuple[int, int, int]] = []
        final: list[int] = []

        def state(members: list[bytes], depth: int) -> int:
            """The state that accepts what ``members`` hold from ``depth`` on."""
            ends = len(members[0]) == depth if members else False
            rank, out = int(ends), []
            for byte, group in groupby(members[ends:], key=lambda w: w[depth]):
                below = list(group)
                out.append((byte, state(below, depth + 1), rank))
                rank += len(below)
            signature = (ends, *out)
            if signature not in states:
                states[signature] = len(final)
                edges.extend((len(final) * 256 + byte, target, output) for byte, target, output in out)
                final.append(int(ends))
            return states[signature]

        start = state(found, 0)
        table = np.array(sorted(edges), dtype=np.int64).reshape(-1, 3).T
        ids, bounds = ragged([entries[w] for w in found])
        parts = [*table, np.array(final), ids, bounds, np.array([start, max(map(len, found), default=0)])]
        return np.concatenate([[len(parts)], [len(p) for p in parts], *parts]).astype(np.int64)

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank, or -1 for words that the lexicon lacks."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(sizes) - sizes
        state = np.where(sizes <= self.longest, self.start, -1)
        rank = np.zeros(len(words), dtype=np.int64)
        for step in range(self.longest if len(self.keys) else 0):
            rows = np.flatnonzero((state >= 0) & (sizes > step))
            if not len(rows):
                break
            keys = state[rows] * 256 + raw[starts[rows] + step]
            edge = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[edge] == keys
            state[rows] = np.where(known, self.targets[edge], -1)
            rank[rows] += self.outputs[edge]
        return np.where((state >= 0) & (self.final[state] == 1), rank, -1)

    def table(self) -> Ragged:
        """The ids of all words by rank."""
        return self.ids, self.bounds
