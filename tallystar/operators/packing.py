"""Look up attributes from a dimension that is too large to broadcast, without shuffling the order lines.

Attributes such as segment have low cardinality regardless of the number of customers. Their values are
dictionary-encoded, and the codes of consecutive keys are bit-packed into 64-bit words. The packed table has
up to 64 times fewer rows than the dimension, and is used only if its materialized size allows a broadcast.
A set of keys is packed the same way, as a bitmap with one bit per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, shiftright, struct

from tallystar.operators.keys import flag_matches, members, with_parent
from tallystar.sources.storage import fits_broadcast, materialize, materialize_and_count

# Supported code widths in bits. Code 0 is reserved for keys missing from the dimension.
_CODE_BITS = (1, 2, 4, 8, 16)


def _word(key: str, bits: int) -> Column:
    return shiftright(key, (64 // bits).bit_length() - 1)


def _offset(key: str, bits: int) -> str:
    return f"int({key} & {64 // bits - 1}) * {bits}"


@dataclass(frozen=True)
class PackedAttributes:
    """Dimension attributes stored as bit-packed ``words`` indexed by integer key, plus a ``codes`` dictionary."""

    key: str
    bits: int
    words: DataFrame
    codes: DataFrame

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the decoded attributes to every row. They are null for null or unmatched keys."""
        code = expr(
            f"shiftrightunsigned(_packed, {_offset(self.key, self.bits)}) & {2**self.bits - 1}"
        )
        return (
            rows.join(self.words, _word(self.key, self.bits) == col("_word"), "left")
            .join(self.codes, code == col("_code"), "left")
            .select(*rows.columns, "_labels.*")
        )


def pack_attributes(
    dim_df: DataFrame, key: str, columns: Sequence[str]
) -> PackedAttributes | None:
    """Bit-pack ``columns`` of each key's first row. Return None if cardinality is too high or keys are too sparse."""
    members_df = materialize(
        members(dim_df, key, columns).select(key, struct(*columns).alias("_labels")),
        "members",
    )
    values_df, cardinality = materialize_and_count(
        members_df.select("_labels").distinct(), "labels"
    )
    bits = next((bits for bits in _CODE_BITS if cardinality < 2**bits), None)
    if bits is None:
        return None
    code = row_number().over(Window.orderBy("_labels")).cast("bigint")
    codes_df = materialize(values_df.withColumn("_code", code), "codes")
    pack_expr = expr(f"bit_or(shiftleft(_code, {_offset(key, bits)})) AS _packed")
    words_df = materialize(
        members_df.join(codes_df, "_labels")
        .groupBy(_word(key, bits).alias("_word"))
        .agg(pack_expr),
        "words",
    )
    return (
        PackedAttributes(key, bits, words_df, codes_df)
        if fits_broadcast(words_df) and fits_broadcast(codes_df)
        else None
    )


def _flag_with_bitmap(
    rows: DataFrame, listed: DataFrame, key: str, flag: str
) -> DataFrame | None:
    """Flag matches using a bitmap. Return None if the keys can be broadcast directly or the bitmap cannot."""
    if fits_broadcast(listed.select(key)):
        return None
    pack_expr = expr(f"bit_or(shiftleft(1L, {_offset(key, 1)})) AS _packed")
    bitmap_df = materialize(
        listed.groupBy(_word(key, 1).alias("_word")).agg(pack_expr), "words"
    )
    if not fits_broadcast(bitmap_df):
        return None
    joined_df = rows.join(bitmap_df, _word(key, 1) == col("_word"), "left")
    return joined_df.withColumn(
        flag, expr(f"getbit(_packed, {_offset(key, 1)}) <=> 1")
    ).drop(*bitmap_df.columns)


def flag_integer_matches(
    rows: DataFrame, listed: DataFrame, key: str, flag: str
) -> DataFrame:
    """Like :func:`flag_matches` for integer keys, using a bitmap when that avoids shuffling ``rows``."""
    flagged_df = _flag_with_bitmap(rows, listed, key, flag)
    return flag_matches(rows, listed, key, flag) if flagged_df is None else flagged_df


def only_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Like :func:`with_parent` for integer keys, using a bitmap when that avoids shuffling ``rows``."""
    flagged_df = _flag_with_bitmap(rows, listed, key, "_listed")
    return (
        with_parent(rows, listed, key)
        if flagged_df is None
        else flagged_df.filter("_listed").drop("_listed")
    )
