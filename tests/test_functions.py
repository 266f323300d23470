"""Test column functions against Python's exact arithmetic and string methods."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallystar.functions.arithmetic import (
    line_percent,
    sum_line_amount,
    percent,
    rounded_ratio,
)
from tallystar.functions.parsing import (
    is_unparseable,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_time,
    parse_whole,
)
from tallystar.functions.sales import MARGIN_BANDS, is_cancelled, margin_band
from tallystar.functions.status import TIER_TYPES, color, rag_status
from tallystar.functions.text import normalize_label, strip, title_case
from tallystar.model import AMOUNT_TYPE, PRICE_TYPE, SEGMENTS, to_ddl
from tests.landing import CENT

LARGEST_AMOUNT = Decimal("999999999999.99")


@pytest.fixture
def applied(frame):
    """Return a helper that applies a column function to strings and maps each input to its result.

    The function receives the column name rather than a Column.
    """
    return lambda column_func, texts: dict(
        frame("text string", [(text,) for text in texts])
        .select("text", column_func("text"))
        .collect()
    )


def number_like_texts() -> list[str]:
    """Generate synthetic numeric strings, both valid and malformed."""
    rng = random.Random(1)
    fuzzed = [
        "".join(rng.choices("0012599..+-eE ", k=rng.randint(0, 6))) for _ in range(4000)
    ]
    limits = [
        "99999999.994",
        "99999999.995",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e-999999999",
        "1e999999999",
    ]
    return [
        *fuzzed,
        *limits,
        "1.005",
        "-1.005",
        "12,50",
        "NaN",
        "Infinity",
        "3 pcs",
        "\t7",
        "7\n",
        "٣",
        "1d",
        "0x1",
    ]


def parse_exact_decimal(text: str) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
        else None
    )


def test_parse_decimal_rounds_half_up_and_returns_null_on_overflow(applied):
    def expected(text: str) -> Decimal | None:
        number = parse_exact_decimal(text)
        is_in_range = number is not None and number.copy_abs() < Decimal("99999999.995")
        return number.quantize(CENT, ROUND_HALF_UP) if is_in_range else None

    texts = number_like_texts()
    assert applied(lambda column: parse_decimal(column, PRICE_TYPE), texts) == {
        text: expected(text) for text in texts
    }


def test_parse_whole_accepts_only_32_bit_integers(applied):
    def expected(text: str) -> int | None:
        number = parse_exact_decimal(text)
        return (
            int(number)
            if number is not None
            and -(2**31) <= number < 2**31
            and number == int(number)
            else None
        )

    texts = number_like_texts()
    assert applied(parse_whole, texts) == {text: expected(text) for text in texts}


def test_date_and_timestamp_parsing_requires_valid_values_in_exact_format(applied):
    invalid_dates = dict.fromkeys(
        ["2023", "2023-2-3", "2023-02-30", "2023-02-03 10:00:00", "\t2023-02-03", None]
    )
    dates = {" 2020-02-29 ": date(2020, 2, 29)} | invalid_dates
    assert applied(parse_date, dates) == dates

    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30)
    timestamps = dict.fromkeys(
        ["2023-03-12 02:30:00", " 2023-03-12T02:30:00"], dst_gap_timestamp
    )
    timestamps |= dict.fromkeys(
        [
            "2023-03-12",
            "2023-03-12 24:00:00",
            "2023-03-12 10:00:60",
            "2023-03-12 10:00:00Z",
        ]
    )
    assert applied(parse_time, timestamps) == timestamps


def test_parse_flag_defaults_to_true_unless_explicitly_false(applied):
    flags = dict.fromkeys(["false", "F", " no ", "N", "0"], False) | dict.fromkeys(
        ["Y", "maybe", "", None], True
    )
    assert applied(parse_flag, flags) == flags
    unparseable = applied(lambda column: is_unparseable(column, "boolean"), flags)
    assert [text for text in flags if unparseable[text]] == ["maybe", ""]


def test_strip_and_title_case_match_python_string_methods(applied):
    rng = random.Random(2)
    alphabets = ["abAB '-4", "abABéÉжЖ霧 \t\n  '-4"]
    names = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 8)))
        for alphabet in alphabets
        for _ in range(1500)
    ]
    normalized = applied(lambda column: title_case(strip(col(column))), names)
    assert normalized == {name: name.strip().title() or None for name in names}


def test_normalize_label_corrects_only_case(applied):
    segments = {
        "smb": "SMB",
        "MID-MARKET": "Mid-Market",
        " smb": " smb",
        "Other": "Other",
        None: None,
    }
    assert (
        applied(lambda column: normalize_label(col(column), SEGMENTS), segments)
        == segments
    )


def test_percentages_round_half_even_from_exact_value(frame):
    rng = random.Random(3)
    pairs = [
        (LARGEST_AMOUNT, CENT),
        (CENT, -LARGEST_AMOUNT),
        (CENT, 0 * CENT),
        (None, CENT),
        (CENT, None),
    ]
    for _ in range(1000):
        factor = rng.choice((1, -1)) * rng.randint(1, 10 ** rng.randint(0, 9))
        tie_numerator = factor * (2 * rng.randrange(-9000, 9000) + 1)
        pairs += [
            ((tie_numerator + offset) * CENT, factor * 20000 * CENT)
            for offset in (-1, 0, 1)
        ]
    results_df = frame(f"part {AMOUNT_TYPE}, whole {AMOUNT_TYPE}", pairs).select(
        "*", line_percent("part", "whole"), rounded_ratio("part", "whole", 100)
    )
    for part, whole, *rounded in results_df.collect():
        expected = (
            float(round(100 * Fraction(part) / Fraction(whole), 2))
            if part is not None and whole
            else None
        )
        assert rounded == [expected, expected], (part, whole)


def test_percent_is_exact_at_threshold(frame):
    df = frame(
        f"part {AMOUNT_TYPE}, whole {AMOUNT_TYPE}",
        [(CENT * 2 * n, CENT * 5 * n) for n in range(1, 500)],
    )
    assert df.select(percent(col("part"), col("whole"))).distinct().collect() == [
        (40.0,)
    ]


def test_sum_line_amount_is_exact_when_cents_exceed_int64(spark):
    df = spark.range(200_000).selectExpr(
        f"CAST(if(id % 2 = 0, {LARGEST_AMOUNT}, -0.07) AS {AMOUNT_TYPE}) AS amount"
    )
    totals_df = df.select(
        sum_line_amount("amount"),
        sum_line_amount("amount", "amount < 0"),
        sum_line_amount("amount", "false"),
    )
    assert totals_df.first() == (100_000 * LARGEST_AMOUNT - 7000, -7000, 0)


def test_margin_band_upper_bounds_are_inclusive(frame):
    bands = {
        (100, 100 - upper_bound): label for upper_bound, label in MARGIN_BANDS.items()
    }
    bands |= {(100, 79): MARGIN_BANDS[40]} | dict.fromkeys(
        [(100, 100), (100, 120), (100, -1), (0, -5), (-10, -20)]
    )
    banded_df = frame("list_price int, unit_cost int", bands).select("*", margin_band())
    assert {(price, cost): band for price, cost, band in banded_df.collect()} == bands


def test_is_cancelled_requires_exact_status_match(frame):
    statuses_df = frame(
        "order_status string",
        [("Cancelled",), ("cancelled",), ("Cancelled ",), (None,)],
    )
    assert [row[0] for row in statuses_df.select(is_cancelled()).collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_rag_status_uses_per_row_threshold_tiers(frame):
    higher_is_better = ((">=", 10.0), (">=", 7.0), (">=", 4.0), ("<", 4.0))
    cases = [
        ("GREEN", 12.0, *higher_is_better),
        ("GREEN", 7.0, *higher_is_better),
        ("AMBER", 5.0, *higher_is_better),
        ("AMBER", 4.0, *higher_is_better),
        ("RED", 2.0, *higher_is_better),
        ("RED", None, *higher_is_better),
        ("RED", float("nan"), *higher_is_better),
        ("AMBER", 4.0, (">", 4.0), ("<", 4.0), ("=", 4.0), None),
        ("RED", 4.0, ("=>", 1.0), ("<=", float("nan")), (None, 4.0), None),
        ("RED", 4.0, None, None, None, (">", 1.0)),
        ("INFO", 4.0, None, None, None, None),
    ]
    statuses_df = frame(
        f"expected string, value double, {to_ddl(TIER_TYPES)}", cases
    ).select(rag_status("value"))
    assert [row[0] for row in statuses_df.collect()] == [case[0] for case in cases]


def test_color_thresholds_are_inclusive(applied):
    colors = {
        "100": "green",
        "99.9": "yellow",
        "80": "yellow",
        "79.9": "red",
        None: None,
    }
    assert (
        applied(lambda column: color(col(column).cast("double"), 100, 80), colors)
        == colors
    )
