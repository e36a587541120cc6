"""Exact nearest vectors by inner product over vector-approximation files.

Vectors are dealt into blocks. A block keeps, beside the exact vectors, one
small cell number per component. Scanning the cells bounds each score from
both sides; exact vectors are then read from the best bound on, until the k-th
best exact score beats every bound left. Queries come in blocks too, so a task
holds one block of each and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.scratch import saved

BLOCK, QUERY_BLOCK, CELLS = 4096, 512, 32
#: Exact vectors read at once.
READ = 32


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x).

    Vectors that are null or empty, or hold a null or non-finite component, and
    rows without vec_id are left out. Of rows with equal vec_id the smallest
    vector stays.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector"),
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _block(table: pa.Table) -> pa.Table:
    """One row with the ids and vectors of a block, as bytes."""
    ids = table.column("vec_id").to_numpy().astype("<i8")
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().astype("<i8")
    return pa.table({"size": [len(vectors) // len(ids)], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks of about ``size``, those of one length together."""
    parts = max(1, -(-vectors.count() // size))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("length", F.size("vector"))
    return dealt.groupBy("length", "part").applyInArrow(_block, "size long, ids binary, vectors binary")


class Approximation:
    """The cells of a block: per component equal steps from its smallest value on."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.low = vectors, vectors.min(axis=0)
        self.step = (vectors.max(axis=0) - self.low) // CELLS + 1
        self.cells = ((vectors - self.low) // self.step).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query and vector the score of the cell's low corner, and for each query what a cell takes or adds."""
        corners = (self.low + self.cells * self.step).astype(np.float64)
        below, above = np.minimum(queries, 0) @ self.step, np.maximum(queries, 0) @ self.step
        return queries.astype(np.float64) @ corners.T, below, above


def best(ids: np.ndarray, block: Approximation, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The k best (query_id, vec_id, score) of a block for each query, its own id left out."""
    corners, below, above = block.bounds(queries)
    for query_id, query, corner, down, up in zip(query_ids, queries, corners, below, above, strict=True):
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            sure = np.partition(corner[others], len(others) - k)[len(others) - k] + down
            others = others[corner[others] + up >= sure]
        others = others[np.argsort(-corner[others], kind="stable")]
        found: list[tuple[int, int]] = []
        for at in range(0, len(others), READ):
            if len(found) == k and corner[others[at]] + up < -found[-1][0]:
                break
            rows = others[at : at + READ]
            scores = block.vectors[rows] @ query
            found = sorted([*found, *zip((-scores).tolist(), ids[rows].tolist(), strict=True)])[:k]
        yield from ((int(query_id), vec_id, -score) for score, vec_id in found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product with each query.

    Both tables are (vec_id, vector) with whole numbers whose products fit a
    long. A query's own id is no candidate, nor are vectors of another length.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer candidates has fewer rows.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                found = []
                if row["size"] == row["query_size"]:
                    ids, asked = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
                    block = Approximation(np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1))
                    found = list(best(ids, block, asked, np.frombuffer(row["queries"], "<i8").reshape(len(asked), -1), k))
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    stored = saved(blocks(vectors, BLOCK), "vector-blocks")
    asked = saved(blocks(queries, QUERY_BLOCK).toDF("query_size", "query_ids", "queries"), "query-blocks")
    found = stored.crossJoin(asked).mapInArrow(scored, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    vectors = saved(whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
