"""Token ids of whole texts from the ids of their distinct words.

A word here is a stretch of a text that starts at a single space. Both kinds
of vocabularies used here always split there, so a word's tokens never depend
on its neighbours. A batch of texts is cut into words and hashed in numpy, each
distinct word is looked up once, and the ids of the texts are gathered.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fareline.llm.hashing import BYTE_VALUE, CHUNK, prefix_sums, stretch_hashes

#: Rows of numbers of different lengths: all numbers in one array, and the bounds of the rows in it.
Ragged = tuple[np.ndarray, np.ndarray]
#: Texts that a task cuts into words together, and the bytes that they have at most unless one alone is longer.
TOGETHER, TOGETHER_BYTES = 2000, 2 << 20
#: Distinct words that a task remembers between batches.
REMEMBERED = 1_000_000
#: Words, or lines of them, that are merged in one call; and the letter that stands for a space in byte-level tokens.
LINE, SPACE_LETTER = 200, "Ġ"
#: First bytes of white space; the last four also start other signs, before which a text is then not cut.
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def tokenizer(model: str) -> Tokenizer:
    """The tokenizer that the JSON text ``model`` describes, without truncation and padding."""
    found = Tokenizer.from_str(model)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=2)
def special_strings(model: str) -> tuple[bytes, ...]:
    """Strings that the tokenizer takes as one token wherever they stand."""
    return tuple(t["content"].encode() for t in json.loads(model)["added_tokens"])


def ragged(rows: list[list[int]]) -> Ragged:
    """The rows joined into one array, with their bounds."""
    bounds = np.cumsum([0, *map(len, rows)], dtype=np.int64)
    return np.fromiter((i for row in rows for i in row), dtype=np.int64, count=int(bounds[-1])), bounds


def gathered(table: Ragged, rows: np.ndarray) -> np.ndarray:
    """The given rows of ``table``, one after the other."""
    flat, bounds = table
    starts = bounds[rows]
    sizes = bounds[rows + 1] - starts
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def portions(batches: Iterator[pa.RecordBatch], size: int = TOGETHER, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``size`` rows and of bounded bytes of ``column``, which bounds what a task holds at once."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            most = int(np.searchsorted(ends, ends[at] - sizes[at] + TOGETHER_BYTES, side="right"))
            upto = max(at + 1, min(at + size, most))
            yield batch.slice(at, upto - at)
            at = upto


def before_words(raw: np.ndarray) -> np.ndarray:
    """Where a byte-level vocabulary surely splits: at a space that no white space follows."""
    cuts = np.zeros(len(raw), dtype=bool)
    cuts[:-1] = (raw[:-1] == 32) & ~_WHITE[raw[1:]]
    return cuts


class Words:
    """A batch of texts cut into words.

    ``cuts`` marks the bytes at which words start; ``whole`` strings keep the
    texts that hold them in one piece. ``bounds`` has the first word of each
    text, ``numbers`` each word's number among the distinct ones.
    """

    def __init__(self, texts: list[bytes], cuts: Callable[[np.ndarray], np.ndarray], whole: tuple[bytes, ...] = ()) -> None:
        self.data = b"".join(texts)
        raw = np.frombuffer(self.data, dtype=np.uint8)
        edges = np.cumsum([0, *map(len, texts)], dtype=np.int64)
        marks = np.append(cuts(raw), True)
        for i, text in enumerate(texts):
            if any(w in text for w in whole):
                marks[edges[i] : edges[i + 1]] = False
        marks[edges] = True
        self.starts = np.flatnonzero(marks)
        self.bounds = np.searchsorted(self.starts, edges)
        hashes, at, n = [], 0, len(self.starts) - 1
        while at < n:
            upto = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + CHUNK, side="right")) - 1)
            first = self.starts[at]
            inner = self.starts[at : upto + 1] - first
            hashes.append(stretch_hashes(prefix_sums(BYTE_VALUE[raw[first : self.starts[upto]]]), inner[:-1], inner[1:]))
            at = upto
        found = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
        self.hashes, self.where, self.numbers = np.unique(found, return_index=True, return_inverse=True)

    def distinct(self, chosen: np.ndarray) -> list[bytes]:
        """The chosen ones of the distinct words."""
        where = self.where[chosen]
        return [self.data[a:b] for a, b in zip(self.starts[where].tolist(), self.starts[where + 1].tolist(), strict=True)]

    def per_text(self, table: Ragged) -> list[np.ndarray]:
        """The rows of ``table``, which has one per distinct word, for each text."""
        ends = np.append(0, np.cumsum(np.diff(table[1])[self.numbers]))[self.bounds].tolist()
        flat = gathered(table, self.numbers)
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


class Memory:
    """Rows of words met before, up to a bound; then it starts anew.

    ``hashes`` are sorted, ``places`` has the row of each in ``table``. New rows
    go to the table's end, so that a batch costs little more than its new words.
    """

    def __init__(self) -> None:
        self.hashes, self.places = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.table: Ragged = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def rows(self, words: Words, merge: Callable[[list[bytes]], Ragged]) -> Ragged:
        """A row for each distinct word, by ``merge`` for those not remembered."""
        if len(self.hashes) > REMEMBERED:
            self.__init__()
        at = np.searchsorted(self.hashes, words.hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == words.hashes
        known &= at < len(self.hashes)
        fresh = np.flatnonzero(~known)
        chosen = np.append(self.places, 0)[at]
        chosen[fresh] = len(self.hashes) + np.arange(len(fresh))
        if len(fresh):
            flat, bounds = merge(words.distinct(fresh))
            self.table = np.concatenate([self.table[0], flat]), np.concatenate([self.table[1], bounds[1:] + self.table[1][-1]])
            self.hashes = np.insert(self.hashes, at[fresh], words.hashes[fresh])
            self.places = np.insert(self.places, at[fresh], chosen[fresh])
        return gathered(self.table, chosen), np.append(0, np.cumsum(np.diff(self.table[1])[chosen]))


@lru_cache(maxsize=1)
def _starts_word(model: str) -> np.ndarray:
    """For each id, whether its token starts with a space."""
    tokens = tokenizer(model).get_vocab(with_added_tokens=True)
    starts = np.zeros(max(tokens.values()) + 1, dtype=bool)
    starts[[i for token, i in tokens.items() if token.startswith(SPACE_LETTER)]] = True
    return starts


def merged_words(model: str, words: list[bytes]) -> Ragged:
    """The exact ids of each word by the vocabulary's merges.

    Words with their only space in front are merged in lines of many, and told
    apart again by the tokens that start with a space; others one by one.
    """
    plain = np.fromiter((w[:1] == b" " and w.count(b" ") == 1 for w in words), dtype=bool, count=len(words))
    several, single = np.flatnonzero(plain), np.flatnonzero(~plain)
    lines = [b"".join(words[i] for i in several[at : at + LINE]) for at in range(0, len(several), LINE)]
    lines += [words[i] for i in single]
    found, at = [], 0
    while at < len(lines):
        texts = [line.decode("utf-8", errors="replace") for line in lines[at : at + LINE]]
        found += [np.array(e.ids, dtype=np.int64) for e in tokenizer(model).encode_batch_fast(texts, add_special_tokens=False)]
        at += LINE
    joined = len(lines) - len(single)
    flat = np.concatenate([*found, np.empty(0, dtype=np.int64)])
    split = sum(map(len, found[:joined]))
    ends = split + np.cumsum([0, *map(len, found[joined:])], dtype=np.int64)
    bounds = np.concatenate([np.flatnonzero(_starts_word(model)[flat[:split]]), ends])
    rows = np.empty(len(words), dtype=np.int64)
    rows[np.concatenate([several, single])] = np.arange(len(words))
    return gathered((flat, bounds), rows), np.append(0, np.cumsum(np.diff(bounds)[rows]))
