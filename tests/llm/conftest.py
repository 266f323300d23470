"""Document fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import COLLIDING_COLUMNS, SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for DataFrames of ``(doc_id, text[, source])`` tuples, coalesced to three partitions."""

    def build_row(
        doc_id: int | None, text: str | None, source: str | None = None
    ) -> tuple:
        return (
            doc_id,
            text,
            None,
            source,
            None if text is None else len(text),
            *COLLIDING_COLUMNS,
        )

    def create_df(rows: Iterable[tuple]) -> DataFrame:
        return frame(SCHEMA, [build_row(*values) for values in rows]).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def sample_folder(sample_dir) -> str:
    """Return the directory of the 1,000-document sample dataset."""
    return str(sample_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    """Return the sample texts, keyed and ordered by ``doc_id``."""
    table = pq.read_table(f"{sample_folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
