"""Lossless reading and writing of RFC 4180 CSV files (UTF-8, with a header row).

Spark's defaults would escape quotes with a backslash, trim fields, split records at quoted line
breaks and truncate timestamps to milliseconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
)

from tallystar.functions.parsing import parse_key
from tallystar.model import SOURCE_ROW, SchemaError, to_ddl, require_columns
from tallystar.sources.storage import replacing

# Strings that source systems use to represent null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Multi-line CSV is not splittable, so the file size determines the size of a read task.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as its nullValue. Setting that to a Unicode noncharacter,
# which never occurs in real text, keeps quoted empty strings distinct from null.
_SENTINEL_CHAR = chr(0xFFFF)

# Matches a quoted, unquoted or empty field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'


class MalformedCsvError(SchemaError):
    """Raised when a CSV record is malformed or does not match the header's field count."""


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory, writing nulls as unquoted empty fields and empty strings as quoted ones."""
    with replacing(df.sparkSession, path) as output_path:
        df.write.options(
            **_DIALECT,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(output_path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    keep_empty_text: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV in strict mode, failing on a malformed record or a header that does not match ``schema``."""
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    reader = spark.read.options(**_DIALECT, **strict_options, multiLine=multi_line)
    if keep_empty_text:
        reader = reader.option("nullValue", _SENTINEL_CHAR)
    return reader.schema(schema).csv(path)


def validate_csv_records(
    spark: SparkSession, path: str, header: Sequence[str], multi_line: bool
) -> None:
    """Raise :class:`MalformedCsvError`, naming the file, for an unclosed quote or a wrong field count.

    Spark's parser detects neither reliably: it only checks field counts when all columns are read, and an
    unclosed quote consumes the rest of the file. A single text scan is enough unless records span
    multiple lines, in which case the files are also fully parsed.
    """
    is_complete_record = col("value").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(header) - 1}}}\z"
    )
    unmatched_lines_df = (
        spark.read.text(path).filter(~is_complete_record).filter("trim(value) <> ''")
    )
    has_open_quote = F.sum(regexp_count("value", lit('"'))) % 2 == 1
    file_summary_df = unmatched_lines_df.groupBy(
        col("_metadata.file_path").alias("file")
    ).agg(
        has_open_quote.alias("has_open_quote"), expr("min(left(value, 80)) AS example")
    )
    first_issue = file_summary_df.orderBy(desc("has_open_quote"), "file").first()
    if first_issue is None:
        return
    if not multi_line:
        raise MalformedCsvError(
            f"{first_issue.file} has a line that is no record of {len(header)} fields: {first_issue.example!r}."
            " If quoted fields span lines, read the table as multi-line"
        )
    if first_issue.has_open_quote:
        raise MalformedCsvError(f"{first_issue.file} has a quote that is never closed")
    try:
        read_csv(spark, path, to_ddl(dict.fromkeys(header, "string"))).write.format(
            "noop"
        ).mode("append").save()
    except Py4JJavaError as error:
        if not any(
            marker in str(error) for marker in ("MALFORMED", "TextParsingException")
        ):
            raise
        raise MalformedCsvError(
            f"a record is malformed: {error.java_exception.getMessage()}"
        ) from error


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    null_words: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read the declared columns from CSV by name, ignoring column order and extra columns.

    Files are validated eagerly, so a job fails on malformed input before writing anything. Large files are
    split across tasks unless ``multi_line`` allows quoted line breaks. Integers may be padded or formatted
    like ``1.0``. If ``source_row`` is missing, it is generated as an ID that increases in file order.
    """
    header = spark.read.options(**_DIALECT).csv(path).columns
    require_columns(path, [SOURCE_ROW, *header], types)
    validate_csv_records(spark, path, header, multi_line)
    integer_columns = {
        name: parse_key(name, types[name])
        for name in header
        if types.get(name) in ("int", "bigint")
    }
    read_types = {
        name: "string" if name in integer_columns else types.get(name, "string")
        for name in header
    }
    df = read_csv(spark, path, to_ddl(read_types), multi_line=multi_line).withColumns(
        integer_columns
    )
    if SOURCE_ROW not in header:
        df = df.withColumn(SOURCE_ROW, monotonically_increasing_id() + 1)
    df = df.select(*types)
    return df.replace(list(null_words), None) if null_words else df
