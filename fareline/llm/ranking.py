"""The documents that match a query's terms best, by exact scores over bit-sliced signatures.

Each document has a Bloom filter of its terms and of how often they occur.
Documents of like size lie side by side in a block, sliced by bit: one row of
the block says of every document in it whether the bit is set. The rows of a
term, joined by AND, hold all documents with the term and a few others, so sums
of weighted rows never fall below the documents' scores.

The documents with the highest sums are scored first, by their texts. Their k-th
best score is reached by k documents, so only documents whose sum reaches it can
be among the best. These few are read and scored, and all others are excluded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.hashing import LOWER_VALUE, mix, word_hashes
from fareline.llm.scratch import saved

#: Bytes between terms: all of ASCII but digits and letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: From how many occurrences on a term sets one more key in the filter.
LEVELS = (1, 2, 3, 5, 9, 17)
#: Bits per key at least, rows that each key sets, and rows of the smallest block.
BITS, HASHES, NARROW = 16, 4, 1024
#: Documents and bits of a block at most, and queries that are looked up together.
BLOCK, BLOCK_BITS, QUERIES = 1024, 1 << 24, 256
#: What one occurrence counts at most.
FULL = 1_000_000


def terms(data: bytes) -> np.ndarray:
    """One hash per term of a text; only A-Z count as lower case."""
    return word_hashes(data, LOWER_VALUE, BETWEEN)


def rows_of(found: np.ndarray, level: int, width: int) -> np.ndarray:
    """The rows of a block of ``width`` rows that each term sets at a level."""
    h = mix(found + np.uint64(level))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return (((h & np.uint64(0xFFFFFFFF))[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(width)).astype(np.int64)


class _Waiting:
    """Documents of like size until they fill a block of ``width`` rows."""

    def __init__(self, width: int) -> None:
        self.width, self.ids, self.sizes, self.keys = width, [], [], []

    def full(self) -> bool:
        return len(self.ids) >= max(1, min(BLOCK, BLOCK_BITS // self.width))

    def block(self) -> pa.RecordBatch:
        bits = np.zeros((self.width, len(self.ids)), dtype=bool)
        for i, levels in enumerate(self.keys):
            for level, found in enumerate(levels):
                bits[rows_of(found, level, self.width), i] = True
        found, times = np.unique(np.concatenate([levels[0] for levels in self.keys]), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([self.width]), pa.array([self.ids], pa.list_(pa.int64())), pa.array([self.sizes], pa.list_(pa.int64())),
             pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
             pa.array([found.view(np.int64)], pa.list_(pa.int64())), pa.array([times], pa.list_(pa.int64()))],
            ["width", "ids", "sizes", "slices", "terms", "holders"],
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, _Waiting] = {}
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            every = terms(text.as_py() or b"")
            if not len(every):
                continue
            found, times = np.unique(every, return_counts=True)
            levels = [found[times >= least] for least in LEVELS]
            width = max(NARROW, BITS << (sum(map(len, levels)) - 1).bit_length())
            own = waiting.setdefault(width, _Waiting(width))
            own.ids.append(doc_id)
            own.sizes.append(len(every))
            own.keys.append(levels)
            if own.full():
                yield waiting.pop(width).block()
    for own in waiting.values():
        yield own.block()


def signatures(documents: DataFrame) -> DataFrame:
    """The blocks of all documents that have a term: their ids and numbers of terms, the bit slices, and how many hold each term."""
    return documents.mapInArrow(
        _blocks, "width long, ids array<long>, sizes array<long>, slices binary, terms array<long>, holders array<long>"
    )


class Scale(NamedTuple):
    """What scores depend on beside a document: the documents with terms, and all their terms."""

    documents: int
    terms: int

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """The relative length of documents with so many terms; 100 is the average."""
        return 25 + 75 * sizes * self.documents // self.terms


def counted(times: np.ndarray | int, lengths: np.ndarray | int) -> np.ndarray:
    """What ``times`` occurrences of a term count in a document, in millionths."""
    return 1_000_000_000 * times // (1000 * times + 8 * lengths)


def _asked(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query and how often each occurs."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(terms(text.as_py() or b""), return_counts=True) for text in batch.column("text")]
            items = np.repeat(batch.column("item_id").to_numpy(), [len(t) for t, _ in own])
            columns = [np.concatenate(c) for c in zip(*own, strict=True)] if own else [np.empty(0, np.uint64), np.empty(0, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(columns[0].view(np.int64)), pa.array(columns[1])], ["item_id", "term", "times"])

    texts = queries.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    return texts.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(found, "item_id long, term long, times long")


def weighed(asked: DataFrame, index: DataFrame, scale: Scale) -> DataFrame:
    """Each query's terms and their weights, which are higher the fewer documents hold a term."""
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
    wanted = saved(asked.select("term").distinct(), "query-terms")
    held = held.join(wanted, "term").groupBy("term").agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.log((2 * F.lit(scale.documents) + 2) / (2 * F.col("holders") + 1)))
    return (
        asked.join(held, "term").withColumn("weight", weight.cast("long") * F.col("times")).where("weight > 0")
        .groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
        .select("item_id", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"))
    )


def upper_bounds(width: int, sizes: np.ndarray, slices: bytes, wanted: np.ndarray, scale: Scale) -> np.ndarray:
    """For each wanted term and document of a block, what the term counts there at most."""
    rows = np.frombuffer(slices, dtype=np.uint8).reshape(width, -1)
    lengths = scale.lengths(sizes)
    most = np.zeros((len(wanted), len(sizes)))
    left, before = np.arange(len(wanted)), np.zeros(len(sizes))
    for level, after in enumerate((*LEVELS[1:], None)):
        bits = np.bitwise_and.reduce(rows[rows_of(wanted[left], level, width)], axis=1)
        some = bits.any(axis=1)
        left, bits = left[some], bits[some]
        if not len(left):
            break
        now = np.full(len(sizes), float(FULL)) if after is None else counted(after - 1, lengths).astype(float)
        # Where a term is missing at one level, higher ones are chance; they only raise the bound.
        most[left] += np.unpackbits(bits, axis=1, count=len(sizes)) * (now - before)
        before = now
    return most


def _scan(index: DataFrame, asked: DataFrame, scale: Scale, k: int | None) -> DataFrame:
    """The pairs of queries and documents whose upper bound reaches the query's ``least`` score; with ``k``, each task's k best ones."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: defaultdict[int, list[tuple[float, int]]] = defaultdict(list)
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids, sizes = np.array(row["ids"]), np.array(row["sizes"])
                wanted, place = np.unique(np.concatenate([q["terms"] for q in row["queries"]]), return_inverse=True)
                most = upper_bounds(row["width"], sizes, row["slices"], wanted.view(np.uint64), scale)
                at, out = 0, []
                for q in row["queries"]:
                    sums = np.array(q["weights"], dtype=float) @ most[place[at : at + len(q["terms"])]]
                    at += len(q["terms"])
                    # Sums of floating numbers may fall short by a trifle.
                    reached = np.flatnonzero((sums > 0) & (sums * (1 + 1e-9) >= q["least"]))
                    if k is None:
                        out.append((np.full(len(reached), q["item_id"]), ids[reached], sums[reached]))
                    elif len(reached):
                        top = reached[np.argsort(-sums[reached], kind="stable")[:k]]
                        best[q["item_id"]] = sorted([*best[q["item_id"]], *zip(-sums[top], ids[top].tolist(), strict=True)])[:k]
                if out:
                    yield _pairs(*(np.concatenate(c) for c in zip(*out, strict=True)))
        rows = [(item, doc_id, -bound) for item, top in best.items() for bound, doc_id in top]
        yield _pairs(*(np.array(c) for c in zip(*rows, strict=True))) if rows else _pairs(*(np.empty(0) for _ in range(3)))

    blocks = index.select("width", "ids", "sizes", "slices").crossJoin(asked.select("queries"))
    return blocks.mapInArrow(found, "item_id long, doc_id long, bound double")


def _pairs(items: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(items.astype(np.int64)), pa.array(ids.astype(np.int64)), pa.array(bounds.astype(float))], ["item_id", "doc_id", "bound"]
    )


def _grouped(queries: DataFrame) -> DataFrame:
    """The queries in groups of about QUERIES that are looked up together."""
    groups = max(1, -(-queries.count() // QUERIES))
    dealt = queries.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("part"))
    return saved(dealt.agg(F.collect_list(F.struct("item_id", "terms", "weights", "least")).alias("queries")), "query-groups")


def exact_scores(documents: DataFrame, pairs: DataFrame, queries: DataFrame, scale: Scale) -> DataFrame:
    """The exact score of each pair of query and document above 0, from the document's text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                every = terms(row["text"] or b"")
                own, times = np.unique(every, return_counts=True)
                length = scale.lengths(np.int64(len(every)))
                for q in row["queries"]:
                    wanted = np.array(q["terms"], dtype=np.int64).view(np.uint64)
                    place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    held = np.where(own[place] == wanted, times[place], 0) if len(own) else np.zeros(len(wanted), dtype=np.int64)
                    rows.append((q["item_id"], row["doc_id"], int(np.array(q["weights"]) @ counted(held, length))))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, -(-queries.count() // QUERIES))))
    wanted = (
        pairs.select("item_id", "doc_id").distinct().join(queries, "item_id")
        .groupBy("doc_id", part.alias("part")).agg(F.collect_list(F.struct("item_id", "terms", "weights")).alias("queries"))
    )
    scores = documents.join(saved(wanted, "wanted"), "doc_id").select("doc_id", "text", "queries").mapInArrow(found, "item_id long, doc_id long, score long")
    return scores.where("score > 0").groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))


def ranked(scores: DataFrame, k: int, *by: str) -> DataFrame:
    """The first k rows of each query, with their rank."""
    order = Window.partitionBy("item_id").orderBy(F.desc(by[0]), *by[1:])
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest score above 0 for each query.

    ``documents`` needs doc_id and text, ``queries`` item_id and text; other
    columns are ignored. Returns item_id, rank (from 1), doc_id and score; equal
    scores go by doc_id. Null texts have no terms. Rows without an id take no
    part. Repeated rows count each for how rare terms are, but a doc_id is
    ranked once, by its best text; of texts that share an item_id the smallest
    one is the query.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    index = saved(signatures(texts), "signatures")
    total = index.agg(F.sum(F.size("sizes")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    scale = Scale(total[0] or 0, total[1] or 1)
    asked = saved(weighed(saved(_asked(queries), "asked"), index, scale), "queries")
    likely = ranked(_scan(index, _grouped(asked.withColumn("least", F.lit(0).cast("long"))), scale, k), k, "bound", "doc_id")
    first = ranked(exact_scores(texts, saved(likely, "likely"), asked, scale), k, "score", "doc_id")
    least = saved(first.where(F.col("rank") == k).select("item_id", F.col("score").alias("least")), "least")
    bounded = asked.join(least, "item_id", "left").withColumn("least", F.coalesce("least", F.lit(0).cast("long")))
    candidates = saved(_scan(index, _grouped(bounded), scale, None), "candidates")
    return ranked(exact_scores(texts, candidates, asked, scale), k, "score", "doc_id").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
