"""Apply one corpus operator to a folder of Parquet tables and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm import queries
from tallystar.llm.byte_bpe import Vocabulary, encode
from tallystar.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    EOS_TOKEN_ID,
    WORD_TOKENIZER_FILE,
    read_documents,
    resolve_tokenizer_path,
)
from tallystar.llm.revisits import resolve_revisits
from tallystar.llm.secret_scan import (
    build_corpus_dictionary,
    fit_secret_model,
    scan_secrets,
)
from tallystar.llm.text_encoder import WordEncoder
from tallystar.llm.token_store import write_token_store
from tallystar.llm.warc import read_archives
from tallystar.session import build_session


def archived_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve not-modified revisit records in the WARC files under ``archives`` to their original responses."""
    return resolve_revisits(read_archives(spark, f"{folder}/archives"))


def scored_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Score candidate secrets with a random forest trained on ``findings.parquet``. ``path`` defaults to ``source``."""
    docs = read_documents(spark, folder)
    model = fit_secret_model(
        spark.read.parquet(f"{folder}/findings.parquet"), build_corpus_dictionary(docs)
    )
    return scan_secrets(
        docs if "path" in docs.columns else docs.withColumn("path", docs["source"]),
        model,
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as byte-level BPE token IDs, verified by round-trip decoding."""
    return encode(
        read_documents(spark, folder),
        Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)),
        verify=True,
    )


# These commands write a Parquet table. TOKEN_STORE is separate because it writes its own file format.
COMMANDS = {
    "revisits": archived_revisits,
    "urls": queries.url_verdicts,
    "quality": queries.quality_verdicts,
    "secrets": scored_secrets,
    "copies": queries.exact_copies,
    "near-copies": queries.near_copy_classes,
    "mix": queries.curriculum_plan,
    "token-counts": queries.document_token_counts,
    "token-ids": token_ids,
}
TOKEN_STORE = "token-store"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m tallystar.llm", description=__doc__
    )
    parser.add_argument("command", choices=[*COMMANDS, TOKEN_STORE])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, pages.parquet, findings.parquet or archives",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == TOKEN_STORE:
        encoder = WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
        write_token_store(
            read_documents(spark, args.tables), args.output, encoder, EOS_TOKEN_ID
        )
    else:
        COMMANDS[args.command](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
