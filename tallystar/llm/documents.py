"""Column expressions and joins shared by all document operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since results cannot reference them."""
    return docs.filter(col("doc_id").isNotNull())


def only(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter to documents whose ``doc_id`` is in ``doc_ids``, and deduplicate by ID and text.

    The ID table grows with the corpus, so this uses a shuffle hash join instead of a broadcast join.
    """
    matched_docs = docs.join(
        doc_ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )
    return matched_docs.dropDuplicates(["doc_id", "text"]).select(
        *map(named, docs.columns)
    )


def write_order_key(docs: DataFrame) -> Column:
    """Return a struct sort key that restores write order, since Spark may read a table's files in any order.

    Rows that are not read directly from files keep their current order.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        file_metadata = expr("struct('' AS file_name, 0L AS file_block_start)")
    return struct(
        regexp_extract(file_metadata["file_name"], r"^part-(\d+)", 1)
        .try_cast("int")
        .alias("shard"),
        file_metadata["file_block_start"].alias("byte"),
        monotonically_increasing_id().alias("row"),
    )


def named(column: str) -> Column:
    """Reference a column by its literal name, quoting it to handle dots and backticks."""
    return col("`" + column.replace("`", "``") + "`")
