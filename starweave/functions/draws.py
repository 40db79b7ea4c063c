"""Deterministic random values generated by hashing a row's key.

Unlike `rand()`, they are independent of partitioning and row order, so task retries and reruns
produce the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64


def random_rank(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer for sorting rows in random order."""
    return xxhash64(lit(seed), *key_cols)


def random_bucket(
    n_buckets: int | Column, seed: int, *key_cols: Column | str
) -> Column:
    """Return a uniform integer in [0, `n_buckets`)."""
    return pmod(random_rank(seed, *key_cols), lit(n_buckets)).cast("int")


def random_fraction(seed: int | str, *key_exprs: str) -> str:
    """Build SQL for a uniform value in [0, 1); the seed and keys are also SQL expressions."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}, {', '.join(key_exprs)}), 11) / {2**53}D)"
    )


def random_vector(seed: int, key: str, width: int, low: float, high: float) -> Column:
    """Return an array of `width` uniform values between `low` and `high`."""
    element_sql = f"{low}D + {high - low}D * {random_fraction(seed, key, 'place')}"
    return expr(f"transform(sequence(1, {width}), place -> {element_sql})")
