"""Partition large tables by key range, so that jobs read only the partitions they need."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Range IDs wrap around at this value, which caps a table's partition count regardless of its keys.
MAX_RANGES = 65_536


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on the SQL expression ``number``, with ``width`` consecutive values per range.

    Nulls go to range -1. Keys increase over time and updates affect recent orders, so a day's changes
    touch few partitions.
    """

    number: str
    width: int

    @property
    def column(self) -> str:
        """The partition column name. It includes the width so that layouts of different widths are never mixed up."""
        return f"range_of_{self.width}"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the range partition column to ``df``."""
        return df.withColumn(
            self.column,
            expr(f"int(nvl(pmod({self.number} DIV {self.width}, {MAX_RANGES}), -1))"),
        )

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partition directories that the rows of ``df`` map to."""
        return {
            f"{self.column}={range_id}"
            for (range_id,) in self.assign(df).select(self.column).distinct().collect()
        }
