"""The sales star schema definition, shared by readers, cleaning and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame

Star = Mapping[str, DataFrame]
"""DataFrames by table name. Functions look up only the tables they need, so a partial mapping is enough."""

SOURCE_ROW = "source_row"
"""Row number assigned by the loader. Among rows with the same business key, the lowest is the earliest."""

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(14,2)"
FRACTION_TYPE = "decimal(5,2)"
TOTAL_TYPE = "decimal(24,2)"

# Allowed values for the categorical columns.
ORDER_STATUSES = ("Open", "Confirmed", "Shipped", "Delivered", "Cancelled")
CHANNELS = ("Direct", "Partner", "Online", "Retail")
SEGMENTS = ("Enterprise", "Mid-Market", "SMB", "Startup")
QUARTERS = ("Q1", "Q2", "Q3", "Q4")


class SchemaError(LookupError):
    """Raised when a declared table or column is missing."""


class MissingTableError(SchemaError, KeyError):
    """Raised when a requested table is not in the collection."""


@dataclass(frozen=True)
class Field:
    """A column with its declared type and validation constraints."""

    name: str
    type: str = "string"
    nullable: bool = False
    arrives_as_text: bool = False
    bounds: tuple[int, int] | None = None
    values: tuple[str, ...] | None = None
    parent: str | None = None

    @property
    def raw_type(self) -> str:
        return "string" if self.arrives_as_text else self.type


@dataclass(frozen=True)
class Table:
    """A table in the star schema. The first field is its key.

    ``derived`` lists the columns added during cleaning, and ``hierarchy`` is a dimension's
    drill-down path. ``grows`` is false if the table's size does not depend on business volume.
    """

    name: str
    fields: tuple[Field, ...]
    derived: tuple[Field, ...] = ()
    hierarchy: tuple[str, ...] = ()
    grows: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        """Column types as declared."""
        return {field.name: field.type for field in self.fields}

    @property
    def raw_types(self) -> dict[str, str]:
        """Column types in the raw source feed."""
        return {SOURCE_ROW: "bigint"} | {
            field.name: field.raw_type for field in self.fields
        }

    @property
    def processed_types(self) -> dict[str, str]:
        """Column types after cleaning."""
        derived_types = {field.name: field.type for field in self.derived}
        return {SOURCE_ROW: "bigint"} | self.types | derived_types

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Coalesce a fixed-size table to one partition so that aggregations over it avoid a shuffle."""
        return df if self.grows else df.coalesce(1)


DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "bigint"),
        Field("full_date", "date", arrives_as_text=True),
        Field("day_of_week"),
        Field("day_of_month", "int", bounds=(1, 31)),
        Field("week_number", "int", bounds=(1, 53)),
        Field("month_number", "int", bounds=(1, 12)),
        Field("month_name"),
        Field("quarter"),
        Field("year", "int"),
        Field("is_weekend", "boolean", arrives_as_text=True),
        Field("is_holiday", "boolean", arrives_as_text=True),
        Field("fiscal_period"),
    ),
    hierarchy=("year", "quarter", "month_name", "full_date"),
    grows=False,
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", "bigint"),
        Field("product_id"),
        Field("product_name"),
        Field("category"),
        Field("sub_category"),
        Field("brand"),
        Field("unit_cost", PRICE_TYPE, arrives_as_text=True),
        Field("list_price", PRICE_TYPE, arrives_as_text=True),
        Field("is_active", "boolean", arrives_as_text=True),
        Field("launch_date", "date", nullable=True, arrives_as_text=True),
    ),
    derived=(Field("margin_band", nullable=True),),
    hierarchy=("category", "sub_category", "brand", "product_name"),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", "bigint"),
        Field("customer_id"),
        Field("customer_name"),
        Field("segment"),
        Field("industry"),
        Field("email", nullable=True),
        Field("acquisition_date", "date", arrives_as_text=True),
        Field("is_active", "boolean", arrives_as_text=True),
    ),
    hierarchy=("segment", "industry", "customer_name"),
)

DIM_EMPLOYEE = Table(
    "dim_employee",
    (
        Field("employee_key", "bigint"),
        Field("employee_id"),
        Field("full_name"),
        Field("department"),
        Field("job_title"),
        Field("manager_id", nullable=True),
        Field("hire_date", "date", arrives_as_text=True),
        Field("region_key", "bigint", parent="dim_region"),
        Field("is_active", "boolean", arrives_as_text=True),
    ),
    hierarchy=("department", "job_title", "full_name"),
)

DIM_REGION = Table(
    "dim_region",
    (
        Field("region_key", "bigint"),
        Field("country"),
        Field("region"),
        Field("sub_region"),
        Field("city"),
        Field("currency"),
    ),
    hierarchy=("region", "country", "sub_region", "city"),
    grows=False,
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sales_key", "bigint"),
        Field("order_id"),
        Field("line_number", "int"),
        Field("date_key", "bigint", parent="dim_date"),
        Field("product_key", "bigint", parent="dim_product"),
        Field("customer_key", "bigint", parent="dim_customer"),
        Field("region_key", "bigint", parent="dim_region"),
        Field("employee_key", "bigint", parent="dim_employee"),
        Field("quantity", "int", arrives_as_text=True),
        Field("unit_price", PRICE_TYPE, nullable=True, arrives_as_text=True),
        Field("discount_pct", FRACTION_TYPE, nullable=True, arrives_as_text=True),
        Field("sales_amount", AMOUNT_TYPE, nullable=True, arrives_as_text=True),
        Field("cogs", AMOUNT_TYPE, nullable=True, arrives_as_text=True),
        Field("gross_margin", AMOUNT_TYPE, nullable=True, arrives_as_text=True),
        Field("target_amount", AMOUNT_TYPE, nullable=True, arrives_as_text=True),
        Field("order_status", values=ORDER_STATUSES),
        Field("channel", values=CHANNELS),
        Field("created_at", "timestamp_ntz", arrives_as_text=True),
        Field("updated_at", "timestamp_ntz", arrives_as_text=True),
    ),
    derived=(
        Field("gross_margin_pct", "double", nullable=True),
        Field("target_attainment_pct", "double", nullable=True),
        Field("discount_impact", AMOUNT_TYPE, nullable=True),
        Field("is_revenue_eligible", "boolean"),
    ),
)

DIMENSIONS = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE, DIM_REGION)
TABLES = {table.name: table for table in (*DIMENSIONS, FACT_SALES)}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def require_columns(
    table: str, actual_cols: Iterable[str], required_cols: Iterable[str]
) -> None:
    """Raise a :class:`SchemaError` listing any required columns that are missing from a table."""
    available_cols = set(actual_cols)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise SchemaError(
            f"table {table} lacks declared columns: {', '.join(missing_cols)}"
        )


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that opens each table once, on first access.

    A DataFrame keeps the file listing it was opened with, so all readers of one ``LazyTables``
    see the same snapshot of a table. Tables that are never accessed need not exist.
    """

    def __init__(
        self, names: Iterable[str], open_table: Callable[[str], DataFrame]
    ) -> None:
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table
        self._locks = {name: Lock() for name in self._tables}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise MissingTableError(f"table {name} is missing")
        with self._locks[name]:
            if self._tables[name] is None:
                self._tables[name] = self._open_table(name)
            return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)
