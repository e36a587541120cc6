"""Long strings of bytes, or of words, that occur more than once in a corpus.

The search follows the difference-cover way of suffix sorting. Only a sample of
all suffixes is named at first. The sample is chosen by content, so that equal
strings are sampled at equal places; it needs far fewer positions than residues
of a fixed period would. Sampled prefixes are named by hashes, as only their
equality matters, and each other suffix is attached to the sample within it:

1. A string whose sample has a name of its own is unique.
2. A stretch of strings around one sample that occurs again as a whole is
   repeated, all of it.
3. The few strings between, at the ends of copied passages, get names over
   their full length, and equal neighbours in the order of names are repeats.

Names meet in grouped counts that combine map-side, so a passage that very many
documents share costs no task more than others. A text that repeats a line very
often counts it once, with a number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.hashing import BYTE_VALUE, prefix_sums, stretch_hashes, word_hashes, word_starts
from fareline.llm.scratch import saved
from fareline.llm.word_ids import portions

#: Bytes of a string that counts as repeated, and of a sampled prefix within it.
LENGTH, SAMPLED = 400, 250
#: Strings of one text that are looked at together.
AT_ONCE = 1 << 20
#: Numbers of 64 bits that tell which texts a join may need.
WORDS_OF_BITS = 1 << 17
_PLACE = np.uint64((1 << 24) - 1)
_KEY = ["id", "mark"]


def units(data: bytes, words: bool = False) -> np.ndarray:
    """What strings are made of: the bytes of a text, or one hash per word."""
    return word_hashes(data, BYTE_VALUE) if words else np.frombuffer(data, dtype=np.uint8)


def _sums(part: np.ndarray) -> np.ndarray:
    return prefix_sums(BYTE_VALUE[part] if part.dtype == np.uint8 else part)


def parts(text: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The starts of all strings of ``length`` units, part by part: first start, how many, and prefix sums."""
    for at in range(0, len(text) - length + 1, AT_ONCE):
        n = min(AT_ONCE, len(text) - length + 1 - at)
        yield at, n, _sums(text[at : at + n + length - 1])


def samples(text: np.ndarray, length: int = LENGTH, sampled: int = SAMPLED) -> list[tuple[np.ndarray, ...]]:
    """The samples of a text, as arrays of name, name of the whole stretch, first and last string start, and times.

    Of the prefixes within a string the one with the smallest hash is its
    sample, the first of equal ones. See ``told_once`` for the times.
    """
    found = []
    for at, n, sums in parts(text, length):
        starts = np.arange(len(sums) - sampled)
        hashes = stretch_hashes(sums, starts, starts + sampled)
        keys, width = (hashes & ~_PLACE) | starts.astype(np.uint64), length - sampled + 1
        rows = np.append(keys, np.full(-len(keys) % width, 2**64 - 1, dtype=np.uint64)).reshape(-1, width)
        upto = np.minimum.accumulate(rows, axis=1).ravel()
        after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        chosen = (np.minimum(after[:n], upto[width - 1 : width - 1 + n]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        last = np.append(first[1:], n) - 1
        found.append(told_once(hashes[chosen[first]], stretch_hashes(sums, first, last + length), first + at, last + at))
    return found


def told_once(names: np.ndarray, stretches: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring samples with each stretch once, and the times that it occurs among them.

    Where it occurs again needs no search. Such places have 0 times, and
    neighbours among them are one range.
    """
    _, where, counts = np.unique(stretches, return_index=True, return_counts=True)
    times = np.zeros(len(stretches), dtype=np.int64)
    times[where] = counts
    kept = np.flatnonzero((times > 0) | np.append(True, times[:-1] > 0))
    return names[kept], stretches[kept], first[kept], last[np.append(kept[1:], len(last)) - 1], times[kept]


def string_names(text: np.ndarray, first: int, last: int, length: int) -> np.ndarray:
    """The names of the strings that start from ``first`` to ``last``."""
    sums = _sums(text[first : last + length])
    starts = np.arange(last - first + 1)
    return stretch_hashes(sums, starts, starts + length)


def covered(starts: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The maximal runs of units covered by strings that start in the given closed ranges."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted(starts):
        if runs and first <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], last + length)
        else:
            runs.append((first, last + length))
    return runs


def in_bytes(data: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as runs of bytes, each with the white space up to the next word."""
    starts = np.append(word_starts(data), len(data))
    return [(int(starts[a]), int(starts[b])) for a, b in runs]


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of equally long arrays (or numbers to repeat) as columns of longs."""
    columns = []
    for i in range(len(names)):
        pieces = [np.broadcast_to(r[i], np.shape(r[-1])).astype(np.uint64, copy=False) if isinstance(r[i], np.ndarray)
                  else np.full(np.shape(r[-1]), r[i], dtype=np.int64).view(np.uint64) for r in rows]
        columns.append(pa.array(np.concatenate(pieces).view(np.int64) if pieces else [], pa.int64()))
    return pa.RecordBatch.from_arrays(columns, names)


def remaining(data: bytes, stretches: list[dict], starts: list[int] | None, length: int, words: bool) -> list[bytes]:
    """The pieces of a text around what its ``repeated_places`` cover; a single piece if they cover nothing."""
    ranges = [(s["first"], s["last"]) for s in stretches if s["whole"]] + [(s, s) for s in starts or ()]
    runs = covered(ranges, length)
    runs = in_bytes(data, runs) if words and runs else runs
    edges = [0, *(edge for run in runs for edge in run), len(data)]
    return [data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _text(pieces: list[bytes]) -> str:
    """The pieces as one text, without signs cut in two."""
    return "".join(piece.decode("utf-8", errors="ignore") for piece in pieces)


def likely(rows: DataFrame, chosen: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` without most of those that have no match in ``chosen``; none that has one is lost.

    A join of the two then moves few rows that it drops. What tells them apart is
    a table of bits that is sent to every task and has the same size for any input.
    """
    key = F.xxhash64(*on)
    word, bit = F.pmod(key, F.lit(WORDS_OF_BITS)), F.shiftright(key, 40).bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = saved(chosen.groupBy(word.alias("word_of_bits")).agg(F.bit_or(one).alias("bits")), "bits")
    found = rows.withColumn("word_of_bits", word).join(F.broadcast(bits), "word_of_bits")
    return found.where(F.col("bits").bitwiseAND(one) != 0).select(*rows.columns)


def repeated_places(texts: DataFrame, length: int = LENGTH, sampled: int = SAMPLED, words: bool = False) -> DataFrame:
    """Where strings start that occur again, for each of ``texts`` (see ``named``) that may hold such.

    Returns id, mark, stretches (ranges of starts, first to last, all of them
    repeated if whole is true) and starts (single ones, or null). Texts are read
    where they lie; only those with strings to compare in full are moved.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*_KEY, "name", "stretch", "first", "last", "times"]
        for batch in batches:
            rows = [
                (key.as_py(), mark.as_py(), *found)
                for key, mark, text in zip(*(batch.column(c) for c in (*_KEY, "text")), strict=True)
                for found in samples(units(text.as_py(), words), length, sampled)
            ]
            yield _batch(rows, names)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for key, mark, text, stretches in zip(*(batch.column(c) for c in (*_KEY, "text", "stretches")), strict=True):
                key, mark, data = key.as_py(), mark.as_py(), units(text.as_py(), words)
                for s in stretches.as_py():
                    if s["compared"]:
                        rows.append((key, mark, int(not s["whole"]), string_names(data, s["first"], s["last"], length), np.arange(s["first"], s["last"] + 1)))
                        size += len(rows[-1][-1])
                if size > 200_000:
                    yield _batch(rows, [*_KEY, "open", "name", "start"])
                    rows, size = [], 0
            yield _batch(rows, [*_KEY, "open", "name", "start"])

    long = texts.where(F.octet_length("text") >= length)
    schema = "id long, mark long, name long, stretch long, first long, last long, times long"
    every = saved(long.select(*_KEY, "text").mapInArrow(sample, schema), "samples")
    found, further = every.where("times > 0"), every.where("times = 0")
    # How often each stretch occurs, and how its name is shared.
    stretches = found.groupBy("name", "stretch").agg(F.sum("times").alias("n"), F.min("id").alias("keeper"))
    shared = stretches.groupBy("name").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"), F.min("n").alias("rarest"))
    known = saved(stretches.join(shared.where("total > 1"), "name"), "stretches")
    plan = saved(
        found.join(known, ["name", "stretch"])
        .select(
            *_KEY,
            F.struct(
                "first", "last", F.expr("n > 1").alias("whole"),
                F.expr("kinds > 1 and rarest = 1 and (n = 1 or id = keeper)").alias("compared"),
            ).alias("stretch"),
        )
        .union(further.select(*_KEY, F.struct("first", "last", F.lit(True).alias("whole"), F.lit(False).alias("compared"))))
        .groupBy(*_KEY).agg(F.collect_list("stretch").alias("stretches")),
        "places",
    )
    unsure = plan.where(F.exists("stretches", lambda s: s.compared))
    suspects = likely(long, unsure, _KEY).join(unsure, _KEY).select(*_KEY, "text", "stretches")
    names = saved(suspects.mapInArrow(spell_out, "id long, mark long, open long, name long, start long"), "names")
    # Strings of stretches known to be repeated only stand as partners for the open ones.
    again = names.groupBy("name").agg(F.count("*").alias("n"), F.max("open").alias("open")).where("n > 1 and open = 1").select("name")
    starts = names.where("open = 1").select(*_KEY, "name", "start").join(again, "name").groupBy(*_KEY).agg(F.collect_set("start").alias("starts"))
    return plan.join(starts, _KEY, "left")


def repeats(
    documents: DataFrame, length: int = LENGTH, sampled: int = SAMPLED, words: bool = False, every: bool = False
) -> DataFrame:
    """The documents that hold repeated strings, without them.

    A byte is removed if a string of ``length`` bytes that starts anywhere else
    too, in the same document or another, covers it. With ``words``, strings are
    ``length`` words, between which white space may differ. ``documents`` needs
    doc_id and text; other columns are ignored. Returns id and mark (which name the
    row, see ``named``), doc_id, n_bytes, n_removed, n_spans and kept (the bytes
    left), only for documents that lose bytes, or for ``every`` one. Null texts count
    as empty. Of repeated rows each loses what the others have too.
    """

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            out = []
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                pieces = remaining(row["text"], row["stretches"] or [], row["starts"], length, words)
                if every or len(pieces) > 1:
                    kept = b"".join(pieces)
                    out.append({
                        "id": row["id"], "mark": row["mark"], "doc_id": row["doc_id"], "n_bytes": len(row["text"]),
                        "n_removed": len(row["text"]) - len(kept), "n_spans": len(pieces) - 1, "kept": kept,
                    })
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema({n: pa.int64() for n in ("id", "mark", "doc_id", "n_bytes", "n_removed", "n_spans")})
    schema = schema.append(pa.field("kept", pa.binary()))
    texts = named(documents)
    return texts.join(repeated_places(texts, length, sampled, words), _KEY, "left" if every else "inner").mapInArrow(
        cleaned, "id long, mark long, doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _keys() -> dict[str, Column]:
    """What tells rows of different content apart: the doc_id and a hash of the text."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return {"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "mark": F.xxhash64(text)}


def named(documents: DataFrame) -> DataFrame:
    """The documents' id, mark, doc_id and text as bytes."""
    return documents.select(
        *[column.alias(name) for name, column in _keys().items()],
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def without_repeats(documents: DataFrame, length: int = LENGTH, sampled: int = SAMPLED, words: bool = False) -> DataFrame:
    """``documents`` with repeated strings (see ``repeats``) taken out of text, and n_chars following it.

    Every row and column stays; a text that is repeated as a whole becomes empty.
    """

    @F.arrow_udf("string")
    def rest(text: pa.Array, stretches: pa.Array, starts: pa.Array) -> pa.Array:
        found = (
            None if s.as_py() is None else _text(remaining(t.as_py() or b"", s.as_py(), one.as_py(), length, words))
            for t, s, one in zip(text, stretches, starts, strict=True)
        )
        return pa.array(found, pa.string())

    places = repeated_places(named(documents), length, sampled, words)
    keyed = documents.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in _keys().items()])
    affected = F.when(F.col("stretches").isNotNull(), F.col("row.text").cast("binary"))
    found = keyed.join(places, _KEY, "left").withColumn("rest", rest(affected, "stretches", "starts"))
    found = found.withColumn("row", F.col("row").withField("text", F.coalesce("rest", "row.text")))
    if "n_chars" in documents.columns:
        found = found.withColumn("row", F.col("row").withField("n_chars", F.coalesce(F.char_length("rest").cast("long"), "row.n_chars")))
    return found.select("row.*")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses to strings of 400 bytes that occur again, with a digest of the rest and its text.

    A letter of which only some bytes are left stands as U+FFFD in the text.
    """
    return repeats(spark.read.parquet(f"{tables}/documents.parquet"), every=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
