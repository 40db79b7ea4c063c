"""Column expressions for rating days.

Two binning rules are in use and they disagree on 15 days: prepared files and exports use
`closed_bin`, the time-aware models use `half_open_bin`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, signum, when

from starweave.domain import DRIFT_EXPONENT, FIRST_DAY, LAST_DAY, N_BINS
from starweave.functions.ratings import as_column

NO_BIN = -1


def is_valid_day(day: Column | str = "day_no") -> Column:
    """Check whether the day is within the dataset's day range."""
    return as_column(day).between(FIRST_DAY, LAST_DAY)


def closed_bin(day: Column | str = "day_no") -> Column:
    """Assign a day to a closed equal-width bin, or `NO_BIN` if the day is invalid.

    A day on a bin boundary goes to the later bin.
    """
    bin_index = floor((as_column(day) - FIRST_DAY) * N_BINS / (LAST_DAY - FIRST_DAY))
    last_bin = lit(N_BINS - 1)
    return when(is_valid_day(day), least(bin_index, last_bin).cast("int")).otherwise(
        NO_BIN
    )


def half_open_bin(day: Column | str = "day_no") -> Column:
    """Assign a day to a right-open equal-width bin, or null if the day is invalid."""
    bin_index = floor(
        (as_column(day) - FIRST_DAY) * N_BINS / (LAST_DAY - FIRST_DAY + 1)
    )
    return when(is_valid_day(day), bin_index.cast("int"))


def day_deviation(
    day: Column | str = "day_no", mean_day: Column | str = "mean_day"
) -> Column:
    """Compute the signed, damped deviation from the user's mean day, or null for an invalid day.

    A null mean day is treated as 0.
    """
    delta = as_column(day) - coalesce(mean_day, lit(0.0))
    return when(is_valid_day(day), signum(delta) * F.pow(F.abs(delta), DRIFT_EXPONENT))
