"""Parse dates and timestamps in source-specific formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from tallystar.functions.parsing import parse_formatted_timestamp
from tallystar.model import SOURCE_ROW, TABLES, LazyTables, Star
from tallystar.operators.keys import union_all

DateFormats = Mapping[str, Sequence[str]]
"""The formats to try, in order, for each column name."""

TEMPORAL_TYPES = {
    field.name: field.type
    for table in TABLES.values()
    for field in table.fields
    if field.type in ("date", "timestamp_ntz")
}

# ISO and day-first formats.
COMMON_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy",
    "dd/MM/yyyy HH:mm",
)


def normalize_dates(raw: Star, formats: DateFormats) -> Star:
    """Normalize date and timestamp strings to the format cleaning expects, leaving unmatched values unchanged."""
    if unknown_columns := formats.keys() - TEMPORAL_TYPES.keys():
        raise ValueError(
            f"{min(unknown_columns)} is no date or time; choose from {', '.join(TEMPORAL_TYPES)}"
        )

    def normalize_table(name: str) -> DataFrame:
        df = raw[name]
        for column in formats.keys() & df.columns:
            candidates = (
                parse_formatted_timestamp(column, fmt).cast(TEMPORAL_TYPES[column])
                for fmt in formats[column]
            )
            df = df.withColumn(
                column,
                coalesce(
                    *(candidate.cast("string") for candidate in candidates), column
                ),
            )
        return df

    return LazyTables(raw, normalize_table)


def match_date_formats(
    tables: Mapping[str, DataFrame], formats: DateFormats
) -> DataFrame:
    """Return each value in the configured columns with its first matching format (1-based) and parsed timestamp.

    Both are null if no format matches. Each table is scanned once, with no shuffle.
    """

    def unpivot_and_parse(table: str, columns: Sequence[str]) -> DataFrame:
        structs = (
            struct(
                lit(column).alias("column_name"),
                col(column).alias("raw_text"),
                array(
                    *(parse_formatted_timestamp(column, fmt) for fmt in formats[column])
                ).alias("moments"),
            )
            for column in columns
        )
        return tables[table].select(
            lit(table).alias("table_name"), SOURCE_ROW, inline(array(*structs))
        )

    columns_by_table = {
        table: [column for column in df.columns if column in formats]
        for table, df in tables.items()
    }
    parse_attempts = union_all(
        unpivot_and_parse(table, columns)
        for table, columns in columns_by_table.items()
        if columns
    )
    format_indices = range(max([1, *map(len, formats.values())]))
    first_match = coalesce(
        *(
            when(get("moments", index).isNotNull(), index + 1)
            for index in format_indices
        )
    )
    return parse_attempts.select(
        "table_name",
        "column_name",
        SOURCE_ROW,
        "raw_text",
        first_match.alias("format_number"),
        try_element_at("moments", first_match).cast("timestamp_ntz").alias("parsed_at"),
    )
