"""Test the CLI commands whose input or output is not a document table."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tallystar.llm.__main__ import main
from tallystar.llm.token_store import read_token_store
from tests.compare import rows
from tests.llm.test_revisits import response, revisit

# Fake credentials for testing. They grant no access.
KEYS = [sha256(bytes([number])).hexdigest()[:32] for number in range(21)]


@pytest.fixture
def run(documents, tmp_path):
    """Return a function that runs a command on a two-document dataset and returns the output path."""
    documents([(1, f"token = {KEYS[0]}"), (2, f"commit {KEYS[0]}")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_command(name: str) -> str:
        main([name, str(tmp_path), f"{tmp_path}/{name}"])
        return f"{tmp_path}/{name}"

    return run_command


def test_revisits_are_resolved_across_archive_files(spark, run, tmp_path):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "first.warc").write_bytes(response("page", "http://a/", 1))
    (tmp_path / "archives" / "second.warc").write_bytes(
        revisit("again", "https://A/", 2)
    )
    assert rows(spark.read.parquet(run("revisits")), "record_id", "payload") == [
        ("again", b"page")
    ]


def test_secrets_are_distinguished_from_hashes_using_labeled_findings(
    spark, frame, run, tmp_path
):
    labeled_rows = [
        (key, None, prefix, "", prefix == "token = ")
        for key in KEYS[1:]
        for prefix in ("token = ", "commit ")
    ]
    schema = (
        "candidate string, path string, before string, after string, is_secret boolean"
    )
    frame(schema, labeled_rows).write.parquet(f"{tmp_path}/findings.parquet")
    assert rows(spark.read.parquet(run("secrets")), "doc_id", "is_secret") == [
        (1, True),
        (2, False),
    ]


def test_token_ids_are_written_for_every_document(spark, run):
    assert rows(
        spark.read.parquet(run("token-ids")).filter("n_tokens = size(ids)"), "doc_id"
    ) == [(1,), (2,)]


def test_token_store_is_written_once_and_not_overwritten_on_rerun(spark, run, tmp_path):
    first_row, second_row = rows(
        read_token_store(spark, run("token-store")), "doc_id", "start", "n_tokens"
    )
    assert (first_row[:2], second_row[:2]) == ((1, 0), (2, first_row[2]))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "token-store").iterdir()
    }
    with pytest.raises(Exception, match="already exists"):
        run("token-store")
    assert {
        file: file.stat().st_mtime_ns for file in (tmp_path / "token-store").iterdir()
    } == original_mtimes
