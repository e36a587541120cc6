"""Packing documents into training sequences by the sum-of-squares rule.

Token ids are computed once per document; only piece lengths travel on. Pieces
are dealt at random into groups of bounded size, and each group is packed by
itself, longest pieces first: a piece goes where the squared counts of open
sequences per residual gap add up to least, and opens a sequence only if none
has room. A group ends with a handful of sequences that are not full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.scratch import saved
from fareline.llm.word_ids import Memory, Words, before_words, merged_words, portions, special_strings, tokenizer_file

ROOM, SEPARATOR = 1024, 2
#: Pieces that one task packs together, on average.
GROUP = 50_000


@lru_cache(maxsize=1)
def _memory(model: str) -> Memory:
    return Memory()


def cut(n: int, room: int = ROOM) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` ids: all full but the first."""
    first = (n - 1) % room + 1
    return [(0, first), *((start, room) for start in range(first, n, room))]


def placed(lengths: np.ndarray, room: int = ROOM) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; ``lengths`` best come in falling order."""
    counts = np.zeros(room + 1)
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # A sequence with gap left + size becomes one with gap left; a full one no longer counts.
        growth = counts[: room + 1 - size] - counts[size:] + 1
        growth[0] = 0.5 - counts[size]
        growth[counts[size:] == 0] = np.inf
        left = int(np.argmin(growth))
        if growth[left] == np.inf:
            left, chosen, used = room - size, used, used + 1
        else:
            chosen = waiting[left + size].pop()
            counts[left + size] -= 1
        if left:
            waiting[left].append(chosen)
            counts[left] += 1
        sequence[i], offset[i] = chosen, room - left - size
    return sequence, offset


def _packed(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["length", "row", "piece"], ascending=[False, True, True])
    sequence, offset = placed(group["length"].to_numpy())
    group["sequence_id"], group["offset"] = group["part"].to_numpy() * 2**32 + sequence, offset
    return group.drop(columns=["row", "part"])


def pack(documents: DataFrame, model_file: str) -> DataFrame:
    """Every document's ids as pieces with their place in a sequence of 1024.

    A document is its ids and then the separator id. Longer ones than a sequence
    are cut, and only their first piece may be short. Returns doc_id, piece,
    start, length, ids_crc32, sequence_id and offset for each row of
    ``documents`` (doc_id, text; other columns are ignored). A null or empty
    text is a piece with the separator alone. Repeated rows are packed each.
    """
    with open(model_file, encoding="utf-8") as f:
        model = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = Words([t.as_py() or b"" for t in batch.column("text")], before_words, special_strings(model))
            texts = words.per_text(_memory(model).rows(words, lambda w: merged_words(model, w)))
            out: list[tuple] = []
            for doc_id, row, ids in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), texts, strict=True):
                whole = np.append(ids, SEPARATOR).astype("<u4")
                for i, (start, length) in enumerate(cut(len(whole))):
                    out.append((doc_id, row, i, start, length, crc32(whole[start : start + length].tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 6,
                ["doc_id", "row", "piece", "start", "length", "ids_crc32"],
            )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.col("text").cast("binary").alias("text"),
    )
    cuts = saved(texts.mapInArrow(pieces, "doc_id long, row long, piece long, start long, length long, ids_crc32 long"), "pieces")
    groups = -(-cuts.count() // GROUP)
    dealt = cuts.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(max(1, groups))))
    return dealt.groupBy("part").applyInPandas(
        _packed, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).withColumn("piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
