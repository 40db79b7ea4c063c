"""Downcasting integer columns to the narrowest types that fit their values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


class ValueRange(NamedTuple):
    """The minimum and maximum of a column; both are None if it has no non-null values."""

    lowest: int | None
    highest: int | None

    @property
    def narrowest_type(self) -> str:
        """The smallest integer type that holds the range."""
        magnitude = max(~(self.lowest or 0), self.highest or 0)
        return next(
            name for name, bits in INTEGER_BITS.items() if magnitude.bit_length() < bits
        )


def compute_value_ranges(df: DataFrame) -> dict[str, ValueRange]:
    """Compute the range of every column in a single pass."""
    bounds = df.select([array(F.min(name), F.max(name)) for name in df.columns]).first()
    return {
        name: ValueRange(*pair) for name, pair in zip(df.columns, bounds, strict=True)
    }


def downcast_columns(df: DataFrame, ranges: dict[str, ValueRange]) -> DataFrame:
    """Losslessly cast each column in `ranges` to its narrowest integer type."""
    return df.withColumns(
        {name: col(name).cast(r.narrowest_type) for name, r in ranges.items()}
    )
