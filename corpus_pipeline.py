"""Cleaning a corpus for language-model training, from raw documents to token ids.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a lost executor costs one stage
at most.

Decisions are made for rows, not ids: each row gets a key of its own, so rows
without an id, or with the same one, are told apart.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.decontaminate import find_items
from shiftlens.llm.near_duplicates import near_duplicate_groups
from shiftlens.llm.piece_encoder import encode_texts
from shiftlens.llm.quality_rules import judge_documents
from shiftlens.llm.secret_scan import mask_secrets
from shiftlens.llm.text import read_documents
from shiftlens.session import cut_lineage, run_dir


#: Column with the key of each row, from the first stage to the last one that needs it.
ROW = "_row"
#: Words of the bit table that tells most kept rows from dropped ones (at most 16 MB of words and bits).
WORDS = 1 << 20


def _with_new_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key for each row, written so that every later read finds the same keys."""
    path = f"{run_dir(docs.sparkSession, 'corpus')}/rows"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs if ROW in docs.columns else _with_new_keys(docs)


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts, with the keys of their rows as ids."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is among the ids of ``dropped``.

    Texts are long, so few of them are shuffled.  Each key has one of 64 bits in one of
    ``WORDS`` words, which are small enough to broadcast.  A row whose bit no dropped key
    has set stays where it is; only the others are joined with the dropped keys.
    """
    dropped = cut_lineage(dropped.select(F.col("doc_id").alias(ROW)))
    word = F.pmod(F.xxhash64(ROW), F.lit(WORDS))
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({ROW}), 58) as int))")
    words = dropped.groupBy(word.alias(f"{ROW}_word")).agg(F.bit_or(bit).alias(f"{ROW}_bits"))
    marked = docs.withColumn(f"{ROW}_word", word).join(F.broadcast(words), f"{ROW}_word", "left")
    is_set = F.coalesce(F.col(f"{ROW}_bits").bitwiseAND(bit) != 0, F.lit(False))
    stay, others = (marked.where(c).drop(f"{ROW}_word", f"{ROW}_bits") for c in (~is_set, is_set))
    return stay.unionByName(others.join(dropped, ROW, "left_anti"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = _with_new_keys(docs)
    return _without(docs, judge_documents(_by_row(docs)).where("kept is not true"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs = _with_keys(docs)
    return _without(docs, near_duplicate_groups(_by_row(docs)).where("not kept"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = _with_keys(docs)
    leaks = find_items(_by_row(docs), read_documents(spark, data_dir, "benchmark"))
    return _without(docs, leaks).drop(ROW)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document; the vocabulary lies in ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("secret scans", hide_secrets),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = read_documents(spark, data_dir)
    folder = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if k + 1 < len(STAGES):
            docs.write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    return docs
