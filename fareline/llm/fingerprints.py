"""MinHash fingerprints of texts, and what they say about neighbours and copies.

A fingerprint holds, for each of many universal hash permutations, the smallest
permuted hash among a text's shingles, runs of 12 bytes. The share of equal
places in two fingerprints estimates the Jaccard likeness of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.hashing import BYTE_VALUE, CHUNK, prefix_sums, stretch_hashes
from fareline.llm.scratch import saved

SHINGLE, PERMUTATIONS, BAND = 12, 128, 4
_RANDOM = np.random.default_rng(5)
#: Permutation i takes a 32-bit hash x to FACTORS[i] * x + SHIFTS[i] modulo 2**32; odd factors make it one to one.
FACTORS = _RANDOM.integers(0, 2**31, (PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 2**32, (PERMUTATIONS, 1), dtype=np.uint32)
#: Hashes permuted at once, so that the products stay in the processor's cache.
_AT_ONCE = 1024


def shingle_hashes(data: bytes) -> Iterator[np.ndarray]:
    """Hashes of all runs of 12 bytes, part by part; a shorter text is one run."""
    raw = np.frombuffer(data, dtype=np.uint8)
    width = min(SHINGLE, len(raw))
    for at in range(0, len(raw) - width + 1, CHUNK) if width else ():
        sums = prefix_sums(BYTE_VALUE[raw[at : at + CHUNK + width - 1]])
        starts = np.arange(len(sums) - width)
        yield stretch_hashes(sums, starts, starts + width)


def fingerprint(data: bytes) -> np.ndarray:
    """The smallest value of each permutation; all ones for an empty text."""
    least = np.full(PERMUTATIONS, 2**32 - 1, dtype=np.uint32)
    for hashes in shingle_hashes(data):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), _AT_ONCE):
            permuted = FACTORS * short[at : at + _AT_ONCE]
            permuted += SHIFTS
            np.minimum(least, permuted.min(axis=1), out=least)
    return least


def written(values: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits, eight per permutation."""
    return values.astype(">u4").tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal places."""
    return float(np.mean(one == other))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _in_turn(documents: DataFrame) -> DataFrame:
    """The documents by falling doc_id, dealt into ranges that each end with a copy of the next range's first.

    The range bounds are quantiles of doc_id, as many as there are shuffle
    partitions; only they and each range's largest doc_id reach the driver.
    """
    spark = documents.sparkSession
    least = -(2**63)
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    ).withColumn("at", F.coalesce("doc_id", F.lit(least)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = sorted(set(rows.agg(F.percentile_approx("at", shares, 10 * parts)).first()[0] or []))
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts])
    rows = rows.withColumn("part", F.size(F.filter(bounds, lambda c: c < F.col("at"))) if cuts else F.lit(0))
    tops = [(r.part, r.top) for r in rows.groupBy("part").agg(F.max("at").alias("top")).orderBy("part").collect()]
    parts_before = [part for part, _ in tops[1:] + tops[:1]]
    before = F.create_map(*[F.lit(v).cast("long") for (_, top), part in zip(tops, parts_before, strict=True) for v in (top, part)])
    own = F.struct(F.col("part").cast("long").alias("part"), F.lit(False).alias("ahead"))
    again = F.struct(F.element_at(before, F.col("at")).alias("part"), F.lit(True).alias("ahead")) if tops else own
    places = F.filter(F.array(own, again), lambda p: p["part"].isNotNull())
    return (
        rows.select("doc_id", "text", "at", F.explode(places).alias("place"))
        .select("doc_id", "text", "at", "place.part", "place.ahead")
        .repartitionByRange(parts, "part")
        .sortWithinPartitions("part", "ahead", F.desc("at"), F.xxhash64("text"))
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the one after it; the last row is carried to the next batch."""
    held = None
    for batch in batches:
        out = []
        for doc_id, data, part, ahead in zip(*(batch.column(c) for c in ("doc_id", "text", "part", "ahead")), strict=True):
            data, part, ahead = data.as_py() or b"", part.as_py(), ahead.as_py()
            if ahead and (held is None or held[3] or held[2] != part):
                held = None
                continue
            values = fingerprint(data)
            if held is not None and held[2] == part:
                text = held[1].decode("utf-8", errors="replace")
                change = edited(text, data.decode("utf-8", errors="replace")).encode()
                changed = fingerprint(change)
                out.append({
                    "doc_id": held[0], "n_chars": len(text), "edited_sha256": sha256(change).hexdigest(),
                    "fingerprint": written(held[4]), "edited_fingerprint": written(changed),
                    "near_edited": likeness(held[4], changed), "near_next": likeness(held[4], values),
                })
            held = None if ahead else (doc_id.as_py(), data, part, ahead, values)
        yield pa.RecordBatch.from_pylist(out, _COMPARED)


_COMPARED = pa.schema({
    "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
})


def fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and that of the next document.

    The next document is the one with the next smaller doc_id, after the
    smallest the largest; rows without doc_id come last, and rows with equal
    doc_id follow each other by a hash of their text. The edited text has its
    last half replaced by the start of the next document. A null text counts as
    empty; empty texts are like each other and like no other text.
    """
    return _in_turn(documents).mapInArrow(
        _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            data = text.as_py()
            if data:
                bands = fingerprint(data).reshape(-1, BAND)
                names = [f"{i}:{written(band)}" for i, band in enumerate(bands)]
                shingles = np.unique(np.concatenate(list(shingle_hashes(data)))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()], pa.int64()), pa.array([names]), pa.array([shingles], pa.list_(pa.int64()))],
                    ["doc_id", "bands", "shingles"],
                )


def near_copies(documents: DataFrame, similar: float = 0.8) -> DataFrame:
    """Pairs of documents whose shingles are at least ``similar``.

    Equal texts are classed first: each names the smallest doc_id among them,
    which stands for all. Those are joined band by band, every two that share a
    band, and the Jaccard likeness of the two full shingle sets decides. Returns
    doc_id, copy_of (the smaller doc_id) and jaccard. Texts without shingles and
    rows without doc_id have no copies.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where(
        "doc_id is not null and octet_length(text) > 0"
    )
    marks = texts.select("doc_id", F.sha2("text", 256).alias("mark"))
    equal = (
        marks.join(marks.groupBy("mark").agg(F.min("doc_id").alias("copy_of")), "mark")
        .where("copy_of < doc_id").select("doc_id", "copy_of", F.lit(1.0).alias("jaccard")).distinct()
    )
    rows = saved(
        texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        .mapInArrow(_banded, "doc_id long, bands array<string>, shingles array<long>"),
        "fingerprints",
    )
    banded = rows.select("doc_id", F.explode("bands").alias("band"))
    pairs = banded.join(banded.toDF("copy_of", "band"), "band").where("copy_of < doc_id").select("doc_id", "copy_of").distinct()
    shared = F.size(F.array_intersect("one", "other"))
    return (
        pairs.join(rows.select("doc_id", F.col("shingles").alias("one")), "doc_id")
        .join(rows.select(F.col("doc_id").alias("copy_of"), F.col("shingles").alias("other")), "copy_of")
        .select("doc_id", "copy_of", (shared / (F.size("one") + F.size("other") - shared)).alias("jaccard"))
        .where(F.col("jaccard") >= similar)
        .union(equal)
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprints(spark.read.parquet(f"{tables}/documents.parquet"))
