"""Column expressions for parsing and formatting numbers.

Patterns end in `\\z`, because `$` would also accept a trailing Unicode line separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    btrim,
    concat,
    floor,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    rint,
    sequence,
    signum,
    transform,
    when,
)

from starweave.functions.ratings import as_column, is_finite

# Regex patterns for numbers in the text files. Eighteen digits always fit in 64 bits.
INTEGER = "[0-9]{1,18}"
DECIMAL = "-?[0-9]{1,9}(?:[.][0-9]+)?"

_LIMB = 10**18
_LIMBS_PER_DOUBLE = 18


def has_fields(line: Column | str, *patterns: str) -> Column:
    """Check whether the entire line matches the field patterns, separated by single spaces."""
    return as_column(line).rlike(rf"\A{' '.join(patterns)}\z")


def parse_decimal(text: Column | str) -> Column:
    """Parse text as a double; return null unless it is exactly one plain decimal number."""
    return when(has_fields(text, DECIMAL), as_column(text).try_cast("double"))


def trim_blanks(text: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(as_column(text), lit(" \t"))


def parse_strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, else null. "", "+" and "-" parse as 0."""
    return when(text.isin("", "+", "-"), lit(0).cast("bigint")).when(
        has_fields(text, "[+-]?[0-9]+"), text.try_cast("bigint")
    )


def format_fixed_point(value: Column | str, decimals: int) -> Column:
    """Format a double like C's `%.Nf`, or as `nan` if it is null or not finite.

    Spark's formatters round the shortest decimal form of a number. Submission files round the
    stored binary value, with exact ties going to even: 2.0005 is stored as 2.000500000000000167
    and becomes 2.001, while 1.0005 is stored as 1.000499999999999945 and becomes 1.000.
    """
    if not 1 <= decimals <= 9:
        raise ValueError(f"decimals must lie in 1..9, not {decimals}")
    value = as_column(value)
    abs_val, scale = F.abs(value), 10**decimals
    frac = _rounded_product(abs_val % 1.0, scale)
    int_part = when(
        abs_val < _LIMB, (floor(abs_val) + floor(frac / scale)).cast("string")
    )
    text = concat(
        when(value < 0, "-").otherwise(""),
        int_part.otherwise(_format_large_double(abs_val)),
        lit("."),
        lpad((frac % scale).cast("string"), decimals, "0"),
    )
    return when(is_finite(value), text).otherwise("nan")


def _rounded_product(fraction: Column, scale: int) -> Column:
    """Round the exact product `fraction * scale` half to even.

    Floating-point error can create a tie that the exact product does not have. Splitting the factor
    into high and low parts (Dekker, 1971) recovers the rounding error, whose sign breaks the tie.
    """
    product = fraction * scale
    scaled = fraction * float(2**27 + 1)
    high = scaled - (scaled - fraction)
    error = (high * scale - product) + (fraction - high) * scale
    correction = when(product % 1.0 == 0.5, signum(error) / 4).otherwise(0.0)
    return floor(rint(product + correction))


def _format_large_double(abs_val: Column) -> Column:
    """Format a double too large for integer types exactly, doubling its mantissa in base 10^18."""
    exponent = floor(log2(abs_val)) - 56
    mantissa = floor(abs_val / F.pow(2.0, exponent))
    zeros = array_repeat(lit(0).cast("bigint"), _LIMBS_PER_DOUBLE - 1)

    def mul_by_two(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, i: Column) -> Column:
            return limb * 2 % _LIMB + when(
                get(limbs, i + 1) >= _LIMB // 2, 1
            ).otherwise(0)

        return transform(limbs, double_with_carry)

    limbs = aggregate(
        sequence(lit(1), exponent), array_append(zeros, mantissa), mul_by_two
    )
    padded = transform(limbs, lambda limb: lpad(limb.cast("string"), 18, "0"))
    return ltrim(array_join(padded, ""), lit("0"))
