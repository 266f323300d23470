"""Preprocess raw documents into token ids in training order.

    spark-submit --py-files tallystar.zip corpus_pipeline.py TABLES OUTPUT

Each stage consumes the full output of the previous one. Results are written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes at most part of one stage. All stages
except the last preserve their input columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm.byte_bpe import Vocabulary, encode
from tallystar.llm.chosen_path import drop_near_duplicates
from tallystar.llm.curriculum import sort_in_training_order, build_linear_schedules
from tallystar.llm.documents import write_order_key
from tallystar.llm.exact_dedup import drop_exact_duplicates
from tallystar.llm.line_cleaning import clean_documents
from tallystar.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    read_documents,
    resolve_tokenizer_path,
)
from tallystar.session import build_session
from tallystar.sources.storage import materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including documents with null or empty text."""
    return clean_documents(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id.

    Null text is treated as empty, and rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Null text is treated as empty, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in training order. Rows with a null id or no words are excluded."""
    return sort_in_training_order(docs, build_linear_schedules(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and decode the ids to verify a lossless round trip. Null text produces no tokens.

    Sorting by ``sequence`` restores the training order.
    """
    sequenced_docs = docs.select(
        "doc_id", "source", "text", write_order_key(docs).alias("sequence")
    )
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    return encode(
        sequenced_docs, vocabulary, keep=["doc_id", "source", "sequence"], verify=True
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids in training order."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
