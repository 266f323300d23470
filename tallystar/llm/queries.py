"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm.byte_bpe import Vocabulary, round_trip
from tallystar.llm.chosen_path import assign_similarity_classes
from tallystar.llm.curriculum import plan_mix, build_linear_schedules
from tallystar.llm.exact_dedup import mark_exact_duplicates
from tallystar.llm.line_cleaning import evaluate_document_quality
from tallystar.llm.text_encoder import WordEncoder
from tallystar.llm.token_counts import count_tokens
from tallystar.llm.token_store import read_token_store, write_token_store
from tallystar.llm.transducer import PieceModel
from tallystar.llm.url_filter import classify_urls
from tallystar.sources.storage import create_scratch_folder

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 4096

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(folder) / filename


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored_token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets, token counts and checksums."""
    store_path = create_scratch_folder(spark, "token-store")
    encoder = WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir))
    write_token_store(read_documents(spark, folder), store_path, encoder, EOS_TOKEN_ID)
    return read_token_store(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the SHA-256 of its token ids and of the decoded text."""
    vocabulary = Vocabulary.from_file(
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    return round_trip(read_documents(spark, folder), vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return assign_similarity_classes(read_documents(spark, folder))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    model = PieceModel.from_file(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    counts_df = count_tokens(read_documents(spark, folder), model)
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether :data:`URL_RULES` allow or block each page, and by which rule. Pages that none fits are allowed."""
    rules_df = spark.sql(
        f"VALUES {', '.join(map(repr, URL_RULES))} AS rules(verdict, host, path)"
    )
    return classify_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules_df)


def curriculum_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-document sampling plan for a mix that ramps up to weights 1, 2, 3, ordered by first use."""
    docs = read_documents(spark, folder)
    plan_df = plan_mix(docs, build_linear_schedules(docs)).selectExpr(
        "*", "get(positions, 0) AS first_position"
    )
    return plan_df.orderBy(plan_df["first_position"].asc_nulls_last(), "doc_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, keeping the document with the largest id in each group."""
    return mark_exact_duplicates(read_documents(spark, folder), keep="largest")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the quality rules, its metrics, and the SHA-256 of its cleaned text."""
    quality_df = evaluate_document_quality(read_documents(spark, folder))
    return quality_df.selectExpr(
        "* EXCEPT (clean_text)", "sha2(clean_text, 256) AS clean_sha256"
    )
