"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, tables) that works on all documents
its predecessor kept. ``tables`` is the folder of input tables, of which the
first stage reads the quality labels. ``run`` applies the stages to the
documents table and stores what each one returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import near_dedup, packing, quality, repeats
from fareline.llm.scratch import saved
from fareline.llm.word_ids import tokenizer_file

#: Words of a passage that may not repeat, and of a sampled prefix within it.
PASSAGE, SAMPLED = 51, 16


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the rows whose text the quality classifier rejects; a null or empty text is scored like any other."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the row with the smallest doc_id of each group of near copies.

    Rows are told apart by a number of their own, so that of repeated rows and
    of copies without doc_id one stays as well.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    groups = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    first = (
        groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", order.alias("order")), "row")
        .groupBy("component_id").agg(F.min("order").alias("order"))
        .select("order.row")
    )
    return rows.join(first, "row", "left_semi").select("document.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take passages of over 50 words out of the texts that occur more than once.

    Every row stays. A null or empty text stays as it is; one that is repeated
    as a whole becomes empty.
    """
    return repeats.without_repeats(docs, PASSAGE, SAMPLED, words=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' ids into training sequences; a null or empty text is a separator alone."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of the documents in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name)
    return docs
