"""Tokens of each document under a sentencepiece BPE vocabulary.

A pre-token is a run of spaces with what follows up to the next space. No piece
of the vocabulary reaches over the start of such a run, so the pieces of a text
are those of its pre-tokens. Each task counts the pieces of a distinct
pre-token once, joins the counts to the pre-tokens of its documents and sums;
ids of documents are never built and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fareline.llm.word_ids import Memory, Ragged, Words, portions, tokenizer_file

#: The sign that stands for a space inside pieces; in a text it reads as a space.
SPACE_SIGN = "▁"
LIMIT = 4096


@lru_cache(maxsize=1)
def _processor(model: bytes) -> tuple[SentencePieceProcessor, Memory]:
    return SentencePieceProcessor(model_proto=model), Memory()


def check_splits_at_spaces(model: bytes) -> None:
    """Refuse a vocabulary with pieces that hold a space after another sign."""
    processor = SentencePieceProcessor(model_proto=model)
    if any(SPACE_SIGN in processor.id_to_piece(i).lstrip(SPACE_SIGN) for i in range(processor.vocab_size())):
        raise ValueError("the vocabulary has pieces that reach over spaces")


def before_runs(raw: np.ndarray) -> np.ndarray:
    """Marks the first space of each run; none after a byte that may end the space sign."""
    cuts = raw == 32
    cuts[1:] &= (raw[:-1] != 32) & (raw[:-1] != SPACE_SIGN.encode()[-1])
    return cuts


def piece_counts(texts: list[bytes], model: bytes) -> list[int]:
    """The number of pieces of each text."""
    processor, memory = _processor(model)

    def counted(tokens: list[bytes]) -> Ragged:
        """One count per pre-token; its first space is put there by the library, a lone one is a piece."""
        pieces = processor.encode([t[1:].decode("utf-8", errors="replace") for t in tokens], num_threads=1)
        return np.fromiter((max(1, len(p)) for p in pieces), np.int64, len(tokens)), np.arange(len(tokens) + 1)

    words = Words([b" " + t if t else t for t in texts], before_runs)
    counts = np.append(0, np.cumsum(memory.rows(words, counted)[0][words.numbers]))
    return (counts[words.bounds[1:]] - counts[words.bounds[:-1]]).tolist()


def token_counts(documents: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of each document, and whether the tokens exceed ``limit``.

    Returns doc_id, n_bytes, n_tokens and over_limit, one row per row of
    ``documents`` (doc_id, text; other columns are ignored). A null text counts
    as empty, with no tokens. ``model_file`` is read where the job is started.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    check_splits_at_spaces(model)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            counts = piece_counts([text.as_py() or b"" for text in batch.column("text")], model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return (
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.col("text").cast("binary").alias("text"),
        )
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
