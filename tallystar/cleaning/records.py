"""Parse customer records from raw CSV strings.

``from_csv`` silently repairs stray and unclosed quotes. Truncated records must be reported instead
of loaded, so a single regex field pattern is used to validate each record and extract its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from tallystar.model import DIM_CUSTOMER, SOURCE_ROW
from tallystar.operators.keys import without_parent
from tallystar.sources.csv import NULL_MARKERS
from tallystar.sources.storage import materialize_for_join

# Matches a quoted field (inner quotes doubled) or a field with no quotes.
# Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, converting null markers to null."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"'), unescaped).otherwise(field)
    return when(~text.isin(*NULL_MARKERS), text)


def parse_customer_records(records: DataFrame) -> DataFrame:
    """Parse each CSV record into a row, skipping empty records and each file's header.

    Records with invalid quoting or too many fields are flagged ``is_malformed`` and their fields are null.
    Missing trailing fields are null. The key is cast to bigint; other fields remain strings.
    """
    columns = DIM_CUSTOMER.columns
    text = col("record_text")
    headers = materialize_for_join(
        records.groupBy("file_name").agg(F.min(SOURCE_ROW).alias(SOURCE_ROW)), "headers"
    )
    is_well_formed = text.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,{len(columns) - 1}}}\z"
    )
    fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    parsed = without_parent(records.filter(text != ""), headers, SOURCE_ROW).withColumn(
        "fields", when(is_well_formed, transform(fields, _unquote_field))
    )
    key = col(DIM_CUSTOMER.key)
    return parsed.select(
        SOURCE_ROW,
        "file_name",
        isnull("fields").alias("is_malformed"),
        *(get("fields", index).alias(name) for index, name in enumerate(columns)),
    ).withColumn(
        DIM_CUSTOMER.key, when(key.rlike(r"\A[0-9]{1,18}\z"), key.try_cast("bigint"))
    )
