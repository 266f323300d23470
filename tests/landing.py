"""Builders for small test landing directories. All names, addresses and data errors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallystar.model import CHANNELS, FACT_SALES, ORDER_STATUSES, SEGMENTS, SOURCE_ROW
from tallystar.sources.feeds import FEED_TYPES

Tables = dict[str, list[dict]]

CENT = Decimal("0.01")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct<operator:string,value:double>": pa.struct(
        [("operator", pa.string()), ("value", pa.float64())]
    ),
}


def _to_arrow_array(values: list, dtype: str) -> pa.Array:
    if not dtype.startswith("decimal"):
        return pa.array(values, _ARROW_TYPES[dtype])
    precision, scale = map(
        int, dtype.removeprefix("decimal(").removesuffix(")").split(",")
    )
    return pa.array(
        [None if v is None else Decimal(str(v)) for v in values],
        pa.decimal128(precision, scale),
    )


def write_feed(path: Path, feed_name: str, rows: list[dict]) -> None:
    """Write a feed's rows to a Parquet file, defaulting ``source_row`` to the row number."""
    numbered_rows = [
        {SOURCE_ROW: row_number} | row for row_number, row in enumerate(rows, start=1)
    ]
    column_types = FEED_TYPES[feed_name]
    columns = {
        column: _to_arrow_array([row.get(column) for row in numbered_rows], dtype)
        for column, dtype in column_types.items()
    }
    pq.write_table(pa.table(columns), path)


def write_landing(
    landing_dir: Path, tables: Tables, without: Sequence[str] = ()
) -> str:
    """Write every feed not in ``without`` to a directory. Feeds missing from ``tables`` are written empty."""
    for feed_name in FEED_TYPES.keys() - without:
        write_feed(
            landing_dir / f"{feed_name}.parquet", feed_name, tables.get(feed_name, [])
        )
    return str(landing_dir)


def day(iso_date: str, **changes) -> dict:
    """Build a valid ``dim_date`` row."""
    parsed_date = date.fromisoformat(iso_date)
    return {
        "date_key": int(f"{parsed_date:%Y%m%d}"),
        "full_date": iso_date,
        "day_of_week": f"{parsed_date:%A}",
        "day_of_month": parsed_date.day,
        "week_number": parsed_date.isocalendar().week,
        "month_number": parsed_date.month,
        "month_name": f"{parsed_date:%B}",
        "quarter": f"Q{(parsed_date.month + 2) // 3}",
        "year": parsed_date.year,
        "is_weekend": str(parsed_date.weekday() >= 5),
        "is_holiday": "False",
        "fiscal_period": f"FY{parsed_date:%Y-P%m}",
    } | changes


def product(key: int, **changes) -> dict:
    """Build a valid ``dim_product`` row."""
    return {
        "product_key": key,
        "product_id": f"PRD-{key:04d}",
        "product_name": f"Widget {key % 17}",
        "category": f"Category {key % 3}",
        "sub_category": f"Range {key % 5}",
        "brand": f"Brand {key % 4}",
        "unit_cost": f"{10 * (key % 10 + 1)}.00",
        "list_price": "100.00",
        "is_active": "True",
        "launch_date": "2020-01-01",
    } | changes


def customer(key: int, **changes) -> dict:
    """Build a valid ``dim_customer`` row."""
    return {
        "customer_key": key,
        "customer_id": f"CUST-{key:05d}",
        "customer_name": f"Firm {key}",
        "segment": SEGMENTS[key % 4],
        "industry": f"Trade {key % 3}",
        "email": f"desk@firm{key}.example",
        "acquisition_date": f"2020-{key % 12 + 1:02d}-15",
        "is_active": "True",
    } | changes


def employee(key: int, manager_key: int | None = None, **changes) -> dict:
    """Build a valid ``dim_employee`` row."""
    return {
        "employee_key": key,
        "employee_id": f"EMP-{key:03d}",
        "full_name": f"Rep {key}",
        "department": f"Team {key % 3}",
        "job_title": f"Grade {key % 2}",
        "manager_id": None if manager_key is None else f"EMP-{manager_key:03d}",
        "hire_date": "2019-06-01",
        "region_key": 1,
        "is_active": "True",
    } | changes


def region(key: int, **changes) -> dict:
    """Build a valid ``dim_region`` row."""
    return {
        "region_key": key,
        "country": f"Country {key % 4}",
        "region": ("Northern Reach", "Amber Coast", "Far Straits")[key % 3],
        "sub_region": f"Area {key % 2}",
        "city": f"City {key}",
        "currency": "QXX",
    } | changes


def line(key: int | None = 1, sales: object = 100, **changes) -> dict:
    """Build a valid ``fact_sales`` row dated 15 January 2023 that references the first row of every dimension."""
    return {
        "sales_key": key,
        "order_id": f"ORD-{key}",
        "line_number": 1,
        "date_key": 20230115,
        **dict.fromkeys(
            ("product_key", "customer_key", "region_key", "employee_key", "quantity"), 1
        ),
        **dict.fromkeys(
            ("unit_price", "sales_amount", "gross_margin", "target_amount"), sales
        ),
        **dict.fromkeys(("discount_pct", "cogs"), 0),
        "order_status": "Delivered",
        "channel": "Direct",
        **dict.fromkeys(("created_at", "updated_at"), datetime(2023, 1, 15, 12)),
    } | changes


def delivered(stored: dict, **changes) -> dict:
    """Convert an order line to a raw extract row with string fields. ``received_at`` defaults to ``updated_at``."""
    text_columns = [field.name for field in FACT_SALES.fields if field.arrives_as_text]
    text_values = {
        name: None if stored[name] is None else str(stored[name])
        for name in text_columns
    }
    return (
        stored
        | text_values
        | {"received_at": stored["updated_at"] or datetime(2023, 1, 16)}
        | changes
    )


def minimal_dimensions() -> Tables:
    """Return the dimension rows that :func:`line` references."""
    return {
        "dim_date": [day("2023-01-15")],
        "dim_product": [product(1)],
        "dim_customer": [customer(1)],
        "dim_employee": [employee(1)],
        "dim_region": [region(1)],
    }


def _generate_order_lines(
    rng: random.Random, date_rows: list[dict], num_orders: int
) -> list[dict]:
    lines: list[dict] = []
    for order_number in range(num_orders):
        date_row = rng.choice(date_rows)
        created_at = datetime.fromisoformat(date_row["full_date"]) + timedelta(
            hours=rng.randrange(24)
        )
        header = {
            "order_id": f"ORD-{order_number:06d}",
            "date_key": date_row["date_key"],
            "customer_key": 1 if order_number % 3 == 0 else rng.randint(1, 40),
            "region_key": rng.randint(1, 8),
            "employee_key": rng.randint(1, 20),
            "order_status": rng.choice(ORDER_STATUSES),
            "channel": rng.choice(CHANNELS),
            "created_at": created_at,
            "updated_at": created_at + timedelta(days=rng.randrange(3)),
        }
        for line_number in range(1, rng.randint(2, 6)):
            quantity = rng.randint(1, 9)
            discount = Decimal(rng.randrange(0, 30, 5)) / 100
            sales = quantity * 100 * (1 - discount)
            cogs = quantity * rng.choice((40, 60, 75))
            measures = {
                "quantity": quantity,
                "unit_price": 100,
                "discount_pct": discount,
                "cogs": cogs,
            }
            measures |= {
                "gross_margin": sales - cogs,
                "target_amount": sales * rng.choice((3, 4, 5)) / 4,
            }
            line_item = {"line_number": line_number, "product_key": rng.randint(1, 30)}
            lines.append(line(len(lines) + 1, sales) | header | line_item | measures)
    return lines


def generate_valid_tables(seed: int = 1) -> Tables:
    """Generate three years of clean sales data, enough to pass the quality gate and the acceptance tests."""
    rng = random.Random(seed)
    date_rows = [
        day(str(date(2021, 1, 1) + timedelta(days=offset)))
        for offset in range(0, 1095, 9)
    ]
    lines = _generate_order_lines(rng, date_rows, 360)
    threshold = {"operator": ">=", "value": 30.0}
    return {
        "dim_date": date_rows,
        "dim_product": [product(key) for key in range(1, 31)],
        "dim_customer": [customer(key) for key in range(1, 41)],
        "dim_employee": [employee(key, key // 2 or None) for key in range(1, 21)],
        "dim_region": [region(key) for key in range(1, 9)],
        "fact_sales": lines,
        "sales_extract": [delivered(fact_row) for fact_row in lines],
        "customer_csv_records": [
            {
                "file_name": f"accounts_{key % 2}.csv",
                "record_text": ",".join(map(str, customer(key).values())),
            }
            for key in range(25, 55)
        ],
        "unpriced_lines": [
            fact_row | {"target_factor": Decimal(rng.randint(8500, 12000)) / 10000}
            for fact_row in lines[:80]
        ],
        "inventory_snapshots": [
            {
                "date_key": date_row["date_key"],
                "product_key": key,
                "inventory_value": rng.randint(0, 900),
            }
            for date_row in date_rows[::10]
            for key in range(1, 8)
        ],
        "kpi_thresholds": [
            {
                "region_key": key,
                "kpi_id": f"KPI-{kpi:03d}",
                "excellent": threshold,
                "good": threshold,
                "warning": threshold,
            }
            for key in range(1, 11)
            for kpi in range(1, 9)
        ],
    }


# Synthetic, deliberately corrupted values, selected by column name suffix.
_DIRTY_NUMBERS = [
    "n/a",
    "12,50",
    "NaN",
    "",
    " 7 ",
    "2.0",
    "2.5",
    "1.005",
    "-1.005",
    "1.2E1",
    "1e30",
    "0",
    "-3",
]
_DIRTY_DATES = ["unknown", "2023-02-30", "2023", " 2020-02-29 ", "01/02/2020"]
_DIRTY_TIMESTAMPS = [
    "pending",
    "2023-03-12",
    "2023-03-12 02:30:00",
    "2023-11-05T01:30:00",
    " 2023-11-04 23:00:00 ",
]
_DIRTY_NAMES = [
    "",
    " \t ",
    "o'dray CO-OP 4x",
    ' "a, b"\r\nc\\ ',
    "NA",
    "ÉLAN журвэк 霧砂x",
    "firm 2",
    "FIRM 3 ",
]
_DIRTY_TEXT_BY_COLUMN = {
    ("quantity", "price", "pct", "amount", "cogs", "margin", "cost"): _DIRTY_NUMBERS,
    ("launch_date", "acquisition_date", "hire_date"): _DIRTY_DATES,
    ("created_at", "updated_at"): _DIRTY_TIMESTAMPS,
    ("is_active", "is_weekend", "is_holiday"): [
        "NO",
        " n ",
        "0",
        "f",
        "yes",
        "unknown",
        "",
    ],
    (
        "product_name",
        "customer_name",
        "full_name",
        "country",
        "region",
        "city",
        "category",
        "department",
    ): _DIRTY_NAMES,
    ("segment",): ["smb", " smb", "ENTERPRISE", "Other"],
    ("email",): ["DESK@firm5.example ", "shared@all.example", " "],
    ("quarter",): ["Q5", "q1"],
    ("order_status",): ["cancelled", "Cancelled ", "Cancelled", "On Hold", "Open", ""],
    ("channel",): ["online", "Phone"],
    ("order_id",): [" ORD-000001", "ORD-000001", ""],
    ("manager_id", "employee_id"): [f"EMP-{key:03d}" for key in (1, 4, 9, 16, 999)],
    ("product_id", "customer_id"): ["prd-1", " CUST-1"],
    ("kpi_id",): ["kpi-001", "KPI-047"],
    ("record_text",): [
        "",
        '7,"open',
        "8,a,b",
        '9,"x ""y"", z",NA,"NULL",a\\b,"",,no',
        "1,2,3,4,5,6,7,8,9",
        'x,a"b',
    ],
}
_NON_NULL_COLUMNS = ("received_at", "file_name", "record_text")


def _generate_dirty_value(
    rng: random.Random, column: str, dtype: str, value: object
) -> object:
    if column not in _NON_NULL_COLUMNS and rng.random() < 0.3:
        return None
    if dtype == "string":
        return rng.choice(
            next(
                (
                    dirty_values
                    for suffixes, dirty_values in _DIRTY_TEXT_BY_COLUMN.items()
                    if column.endswith(suffixes)
                ),
                [value],
            )
        )
    if dtype.startswith("struct"):
        operator = rng.choice(["<", "=", "<=", ">", "=>", None])
        return {"operator": operator, "value": rng.choice([0.0, float("nan"), None])}
    if dtype.startswith("decimal"):
        return rng.choice([0, -CENT, 1, 8])
    return (
        value if dtype == "timestamp_ntz" else rng.choice([0, -1, 1, 2, 13, 64, 9999])
    )


def generate_dirty_tables(seed: int = 2, corruption_rate: float = 0.04) -> Tables:
    """Generate valid tables, then add order line updates, duplicate rows and randomly corrupted values."""
    rng = random.Random(seed)
    tables = generate_valid_tables(seed)
    for fact_row in rng.choices(tables["fact_sales"][:300], k=500):
        updated_at = fact_row["updated_at"] + timedelta(
            days=rng.choice((-2, 0, 1, 1, 40, 70))
        )
        updated_row = fact_row | {
            "updated_at": updated_at,
            "order_status": rng.choice(ORDER_STATUSES),
        }
        received_at = updated_at + timedelta(hours=rng.choice((1, 168, 169)))
        tables["sales_extract"].append(delivered(updated_row, received_at=received_at))
    del tables["fact_sales"][:100]
    for feed_name, rows in tables.items():
        rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 5)]
        rng.shuffle(rows)
        for row in rows:
            for column, dtype in FEED_TYPES[feed_name].items():
                rate_multiplier = 3 if dtype == "string" and len(rows) < 200 else 1
                if (
                    column != SOURCE_ROW
                    and rng.random() < corruption_rate * rate_multiplier
                ):
                    row[column] = _generate_dirty_value(
                        rng, column, dtype, row.get(column)
                    )
    return tables
