import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starweave.functions import arrays, vectors
from starweave.functions.ratings import (
    clip_to_scale,
    denormalize_rating,
    min_max_scale,
    normalize_rating,
)
from starweave.functions.text import format_fixed_point
from starweave.functions.timeline import closed_bin, day_deviation, half_open_bin
from starweave.sources.tables import create_literal_table
from tests.support import get_physical_plan


def evaluate(spark, values, data_type, expression):
    df = create_literal_table(spark, list(enumerate(values)), f"i int, x {data_type}")
    return [value for _, value in sorted(df.select("i", expression).collect())]


def test_closed_and_half_open_bins_differ_on_fifteen_days(spark):
    days = range(1, 2244)
    closed, half_open = (
        evaluate(spark, days, "int", f("x")) for f in (closed_bin, half_open_bin)
    )
    assert closed == [min(29, (day - 1) * 30 // 2242) for day in days]
    assert half_open == [(day - 1) * 30 // 2243 for day in days]
    assert (
        sum(left != right for left, right in zip(closed, half_open, strict=True)) == 15
    )


def test_invalid_days_have_no_bin_or_deviation(spark):
    days = [None, 0, 2244, 2**31 - 1]
    assert evaluate(spark, days, "int", closed_bin("x")) == [-1] * 4
    assert evaluate(spark, days, "int", half_open_bin("x")) == [None] * 4
    assert evaluate(spark, days, "int", day_deviation("x", lit(9.0))) == [None] * 4


def test_deviation_is_signed_and_damped(spark):
    deviations = evaluate(spark, [68, 100, 132], "int", day_deviation("x", lit(100.0)))
    assert deviations == pytest.approx([-4, 0, 4])


def test_clipping_preserves_nulls(spark):
    clipped = evaluate(spark, [None, -2.0, 3.5, 9.0], "double", clip_to_scale("x"))
    assert clipped == [None, 1, 3.5, 5]


def test_rating_normalization_round_trip(spark):
    assert evaluate(spark, [1, 2, 5], "int", normalize_rating("x")) == [0, 0.25, 1]
    assert evaluate(
        spark, [1, 2, 5], "int", denormalize_rating(normalize_rating("x"))
    ) == [1, 2, 5]


@pytest.mark.parametrize(
    "ids", [(2**62, 2**62 + 1, 2**62 + 2), (-(2**63) + 2, 0, 2**63 - 2)]
)
def test_min_max_scaling_is_exact_for_large_ids(spark, ids):
    assert evaluate(spark, ids, "bigint", min_max_scale("x", ids[0], ids[2])) == [
        0,
        0.5,
        1,
    ]


@pytest.mark.parametrize("decimals", [3, 6])
def test_fixed_point_rounds_the_exact_binary_value(spark, decimals):
    rng = random.Random(1)
    midpoints = [
        (n + 0.5) / 10**decimals for n in rng.sample(range(6 * 10**decimals), 3000)
    ]
    values = [
        *midpoints,
        *(math.nextafter(mid, target) for mid in midpoints for target in (0, 9)),
    ]
    values += [n / 1024 for n in range(-3000, 3000)]
    values += [
        0.9999996,
        -1e-9,
        5e-324,
        2.0**53,
        1e18,
        2.0**63,
        1e22,
        -1.7976931348623157e308,
    ]
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(300))
    values += filter(math.isfinite, random_doubles)
    formatted = evaluate(spark, values, "double", format_fixed_point("x", decimals))
    assert formatted == [f"{value:.{decimals}f}" for value in values]


def test_fixed_point_formats_null_and_non_finite_values_as_nan(spark):
    values = [None, math.nan, math.inf, -math.inf, -0.0]
    assert evaluate(spark, values, "double", format_fixed_point("x", 3)) == [
        "nan"
    ] * 4 + ["0.000"]


@pytest.mark.parametrize("width", [3, 100])
def test_dot_product_of_short_and_long_vectors(spark, width):
    vector = np.arange(width) / 7
    products = evaluate(
        spark, [vector.tolist(), None], "array<double>", vectors.dot("x", "x", width)
    )
    assert products == pytest.approx([vector @ vector, 0])


def test_malformed_vectors_are_zero_filled(spark):
    malformed = [None, [1.0], [math.nan, None, -2.0], [-math.inf, 1.0, 2.0, 3.0]]
    cleaned = evaluate(spark, malformed, "array<double>", vectors.finite_vector("x", 3))
    assert cleaned == [[0, 0, 0], [1, 0, 0], [0, 0, -2], [0, 1, 2]]


@pytest.mark.parametrize("shape", [(200,), (200, 3), (200, 80), (0,), (0, 3), (0, 80)])
def test_grouped_sums(shape):
    rng = np.random.default_rng(0)
    index = rng.geometric(0.1, shape[0]).clip(max=49)
    values = rng.random(shape)
    expected = np.zeros((50, *shape[1:]))
    np.add.at(expected, index, values)
    np.testing.assert_allclose(arrays.sum_by(index, values, 50), expected)


def test_keyed_samples_are_uniform_independent_and_deterministic_per_key():
    keys = np.arange(-5000, 5000)
    samples = arrays.keyed_uniform(4, keys, 3)
    np.testing.assert_array_equal(arrays.keyed_uniform(4, keys[::-7], 3), samples[::-7])
    np.testing.assert_allclose(
        np.quantile(samples, [0.1, 0.5, 0.9]), [0.1, 0.5, 0.9], atol=0.01
    )
    series = [*samples[1:].T, samples[:-1, 0], arrays.keyed_uniform(5, keys, 1)[1:, 0]]
    np.testing.assert_allclose(np.corrcoef(series), np.eye(5), atol=0.04)


@pytest.mark.parametrize("batch_rows", [1, 4, 1000])
def test_long_vectors_are_summed_in_one_shuffle(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    df = spark.range(36).selectExpr(
        "id % 2 a", "int(id % 3) b", "array_repeat(float(id), 40) x"
    )
    sums_df = vectors.sum_vectors_by_key(df, ["a", "b"], "x", 40)
    assert get_physical_plan(sums_df).count("Exchange") == 1
    expected = [(i % 2, i % 3, [sum(range(i, 36, 6))] * 40) for i in range(6)]
    assert sorted(sums_df.collect()) == sorted(expected)
