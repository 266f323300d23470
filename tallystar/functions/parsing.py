"""Parse raw feed strings into numbers, dates, timestamps and booleans.

Spark's casts accept formats that feeds do not allow (``2023`` as a date, a timestamp with a time
zone) and would silently produce plausible but wrong values, so each parser validates the format
first. Surrounding spaces are ignored, and malformed or out-of-range values become null.

The parsers take a column name. They are written as SQL because nearly every plan contains
dozens of them, and each Column API operation is a call into the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, isnull

# The decimal cast already rejects misplaced signs and decimal points, so these only check the characters.
_DIGITS_PATTERN = r"[0123456789.+-]++"
_SCIENTIFIC_PATTERN = _DIGITS_PATTERN + r"[eE][+-]?[0-9]++"
_INTEGER_PATTERN = r"[0123456789+-]*+(?:\.0*+)?"
_ZERO_MANTISSA_PATTERN = r"\A[ 0.+-]*+[eE]"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_TRUE_PATTERN = "(?i:true|t|yes|y|1)"
_FALSE_PATTERN = "(?i:false|f|no|n|0)"

# Maps each date format token to its datetime field and the regex for its digits.
_FORMAT_PARTS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-5][0-9]"),
}


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'\A *+{pattern} *+\z')"


def _guard_underflow(text: str) -> str:
    """Rescaling ``1e-999999999`` as a decimal would build a billion digits only to drop them."""
    return f"if(try_cast({text} AS double) = 0, '0', {text})"


def parse_decimal(text: str, decimal_type: str) -> Column:
    """Parse a number such as ``12.50``, ``-3`` or ``1.2E3``, rounding half away from zero."""
    return expr(f"""
        try_cast(CASE
            WHEN {_matches_pattern(text, _DIGITS_PATTERN)} THEN {text}
            WHEN {_matches_pattern(text, _SCIENTIFIC_PATTERN)} THEN {_guard_underflow(text)}
        END AS {decimal_type})
        """)


def parse_whole(text: str) -> Column:
    """Parse a number with no fractional part as an int: ``2.0`` becomes 2, ``2.5`` becomes null."""
    as_decimal = f"try_cast({_guard_underflow(text)} AS decimal(38,28))"
    is_integer = f"{as_decimal} % 1 = 0 AND ({as_decimal} <> 0 OR {text} RLIKE r'{_ZERO_MANTISSA_PATTERN}')"
    return expr(f"""
        CASE
            WHEN {_matches_pattern(text, _INTEGER_PATTERN)} THEN try_cast(try_cast({text} AS decimal(10,0)) AS int)
            WHEN {_matches_pattern(text, _SCIENTIFIC_PATTERN)} AND {is_integer} THEN try_cast({as_decimal} AS int)
        END
        """)


def parse_key(text: str, integer_type: str) -> Column:
    """Parse a key or counter that may have been exported as a float (``7.0``). Cheaper than :func:`parse_whole`."""
    integer_text = rf"regexp_replace({text}, r'\.0*+ *+\z', '')"
    return expr(
        f"try_cast(if(contains({text}, '.'), {integer_text}, {text}) AS {integer_type})"
    )


def parse_date(text: str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return expr(
        f"if({_matches_pattern(text, _DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    )


def parse_time(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without a time zone. Also accepts a ``T`` separator."""
    return expr(
        f"if({_matches_pattern(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"
    )


def parse_formatted_timestamp(text: str, date_format: str) -> Column:
    """The real moment that text spells in a format such as ``dd/MM/yyyy HH:mm``. Missing time parts are 0.

    A format is made of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``, of ``M``, ``d`` and ``H`` for
    one or two digits, and of literal characters. Literal letters stand in single quotes.
    """
    pattern, groups = "", {}
    for token in re.finditer(r"'([^']+)'|([A-Za-z])\2*|.", date_format):
        field, digits = _FORMAT_PARTS.get(token[0], (None, None))
        if token[2] and (field is None or field in groups):
            raise ValueError(
                f"cannot read {token[0]!r} in the date format {date_format!r}"
            )
        if field:
            pattern, groups[field] = f"{pattern}({digits})", f"${len(groups) + 1}"
        else:
            pattern += "".join(
                rf"\x{{{ord(character):x}}}" for character in token[1] or token[0]
            )
    if not groups.keys() >= {"year", "month", "day"}:
        raise ValueError(
            f"the date format {date_format!r} needs a year, a month and a day"
        )
    iso = "{year}-{month}-{day} {hour}:{minute}:{second}".format_map(
        {"hour": 0, "minute": 0, "second": 0} | groups
    )
    normalized = rf"regexp_replace({text}, r'\A *+{pattern} *+\z', '{iso}')"
    return expr(
        f"if({_matches_pattern(text, pattern)}, try_cast({normalized} AS timestamp_ntz), NULL)"
    )


def parse_flag(text: str) -> Column:
    """Parse ``false``, ``f``, ``no``, ``n`` or ``0`` (any case) as false and anything else, including null, as true."""
    return expr(f"{_matches_pattern(text, _FALSE_PATTERN)} IS NOT TRUE")


def parse_as(text: str, declared_type: str) -> Column:
    """Parse a string column with the parser for its declared type."""
    if declared_type.startswith("decimal"):
        return parse_decimal(text, declared_type)
    parsers = {
        "int": parse_whole,
        "date": parse_date,
        "timestamp_ntz": parse_time,
        "boolean": parse_flag,
    }
    return parsers[declared_type](text)


def is_unparseable(text: str, declared_type: str) -> Column:
    """Return whether a string is non-null but not a valid value of the declared type."""
    if declared_type == "boolean":
        return expr(
            _matches_pattern(text, f"(?:{_TRUE_PATTERN}|{_FALSE_PATTERN})")
            + " IS FALSE"
        )
    return isnotnull(text) & isnull(parse_as(text, declared_type))
