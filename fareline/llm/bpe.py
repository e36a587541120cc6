"""Byte-level BPE ids of whole texts, and texts from ids.

The most frequent words of the corpus are merged once and compiled into a
lexicon (``fareline.llm.lexicon``), which Spark hands to every executor and
tasks map into memory. Words that it lacks are merged exactly by the
vocabulary, so the lexicon changes the speed and never the ids.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareline.llm.lexicon import Lexicon
from fareline.llm.word_ids import (
    TOGETHER, Ragged, Words, before_words, gathered, merged_words, portions, ragged, special_strings, tokenizer_file,
)

#: Words in the lexicon, and the bytes that each may have: together they bound its size.
FREQUENT, LONGEST = 50_000, 64


def frequent_words(documents: DataFrame, special: tuple[bytes, ...], size: int = FREQUENT) -> list[bytes]:
    """The words that occur most often in all texts; ties go to the smaller word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2 * TOGETHER):
            words = Words([text.as_py() or b"" for text in batch.column("text")], before_words, special)
            counts = np.bincount(words.numbers, minlength=len(words.hashes))
            found = words.distinct(np.arange(len(counts)))
            short = [i for i, w in enumerate(found) if len(w) <= LONGEST]
            yield pa.RecordBatch.from_arrays(
                [pa.array([found[i] for i in short], pa.binary()), pa.array(counts[short], pa.int64())], ["word", "n"]
            )

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    totals = texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in totals.orderBy(F.desc("n"), "word").limit(size).collect()]


def shipped_lexicon(spark: SparkSession, model: str, frequent: list[bytes]) -> str:
    """Compile the lexicon of the given words and hand it to all executors; returns its file name."""
    ids, bounds = merged_words(model, frequent)
    entries = {w: ids[a:b].tolist() for w, a, b in zip(frequent, bounds[:-1], bounds[1:], strict=True)}
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.npy")
    np.save(path, Lexicon.compiled(entries))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def vocabulary(model_file: str) -> str:
    """The JSON text that describes a tokenizer."""
    with open(model_file, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def looked_up(lexicon: Lexicon, model: str, distinct: list[bytes]) -> Ragged:
    """The ids of each word: from the lexicon, else by merging."""
    ranks = lexicon.ranks(distinct)
    unseen = np.flatnonzero(ranks < 0)
    ids, bounds = lexicon.table()
    more, more_bounds = merged_words(model, [distinct[i] for i in unseen])
    ranks[unseen] = len(bounds) - 1 + np.arange(len(unseen))
    both = np.concatenate([ids, more]), np.concatenate([bounds, more_bounds[1:] + bounds[-1]])
    sizes = np.diff(both[1])[ranks]
    return gathered(both, ranks), np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=1)
def id_bytes(model: str) -> Ragged:
    """The bytes that each id stands for."""
    described = json.loads(model)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    tokens = {i: token for token, i in described["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"] for t in described["added_tokens"]}
    return ragged([[letters[c] for c in tokens.get(i, "")] for i in range(max(tokens) + 1)])


def decoded(ids: np.ndarray, model: str) -> str:
    """The text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    return gathered(id_bytes(model), ids).astype(np.uint8).tobytes().decode("utf-8", errors="replace")


Batches = Iterator[pa.RecordBatch]


def _encoder(documents: DataFrame, model: str, frequent: int) -> Callable[[Batches], Batches]:
    """What turns batches of doc_id and text into doc_id, n_tokens and ids, with a lexicon of the documents' frequent words."""
    special = special_strings(model)
    name = shipped_lexicon(documents.sparkSession, model, frequent_words(documents, special, frequent))

    def encoded(batches: Batches) -> Batches:
        for batch in portions(batches, 2 * TOGETHER):
            words = Words([text.as_py() or b"" for text in batch.column("text")], before_words, special)
            table = looked_up(_lexicon(name), model, words.distinct(np.arange(len(words.hashes))))
            rows = [ids.astype("<u4").tobytes() for ids in words.per_text(table)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(r) // 4 for r in rows], pa.int64()), pa.array(rows, pa.binary())],
                ["doc_id", "n_tokens", "ids"],
            )

    return encoded


def _decoder(model: str) -> Callable[[Batches], Batches]:
    """What adds the text of ``ids`` to batches."""

    def texts(batches: Batches) -> Batches:
        for batch in portions(batches, column="ids"):
            found = [None if i.as_py() is None else decoded(np.frombuffer(i.as_py(), "<u4"), model) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "text"])

    return texts


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def encode(documents: DataFrame, model_file: str, frequent: int = FREQUENT) -> DataFrame:
    """The token ids of each text, as ``ids`` (binary, little-endian unsigned 32-bit).

    Returns doc_id, n_tokens and ids, one row per row of ``documents`` (doc_id,
    text; other columns are ignored). A null text counts as empty. Nothing is
    added, cut or padded; special strings inside texts become their token.
    """
    encoded = _encoder(documents, vocabulary(model_file), frequent)
    return _texts(documents).mapInArrow(encoded, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``; null ids give a null text."""
    kept = encoded.drop("text")
    return kept.mapInArrow(_decoder(vocabulary(model_file)), StructType([*kept.schema, StructField("text", StringType())]))


def encode_and_decode(documents: DataFrame, model_file: str, frequent: int = FREQUENT) -> DataFrame:
    """``decode`` of what ``encode`` returns, in one step: a task's worker encodes a few texts and decodes them at once."""
    model = vocabulary(model_file)
    encoded, texts = _encoder(documents, model, frequent), _decoder(model)
    return _texts(documents).mapInArrow(lambda batches: texts(encoded(batches)), "doc_id long, n_tokens long, ids binary, text string")


def round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    model_file = tokenizer_file("byte_bpe_50k.json")
    both = encode_and_decode(spark.read.parquet(f"{tables}/documents.parquet"), model_file)
    return both.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
