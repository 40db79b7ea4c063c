import numpy as np
import pytest

from starweave.functions.arrays import Groups, put_rows


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
@pytest.mark.parametrize("width", [1, 5, 200])
def test_weighted_sum_exactly_matches_sum_of_products(n_rows, width):
    rng = np.random.default_rng(0)
    groups = Groups(rng.zipf(1.5, n_rows) % 500)
    indices = rng.integers(0, 40, n_rows)
    matrix = rng.random((40, width), np.float32)
    weights = rng.random((n_rows, 1), np.float32)
    expected = groups.sum(weights * matrix[indices])
    np.testing.assert_array_equal(
        groups.weighted_sum(matrix[indices], weights), expected, strict=True
    )
    np.testing.assert_array_equal(
        groups.weighted_sum(matrix, weights, indices), expected, strict=True
    )


@pytest.mark.parametrize("n_rows", [0, 1, 30])
@pytest.mark.parametrize("width", [1, 16])
def test_put_rows_matches_indexed_assignment(n_rows, width):
    rng = np.random.default_rng(0)
    matrix = rng.random((40, width), np.float32)
    indices = rng.permutation(40)[:n_rows]
    expected = matrix.copy()
    values = rng.random((width, n_rows)).T
    expected[indices] = values
    put_rows(matrix, indices, values)
    np.testing.assert_array_equal(matrix, expected, strict=True)


def test_small_groups_use_fast_path_and_exactly_match_reduceat():
    rng = np.random.default_rng(0)
    sizes = np.tile(np.arange(1, 12), 20)
    groups = Groups(np.arange(len(sizes)).repeat(sizes))
    values = rng.random((sizes.sum(), 20), np.float32)
    expected = np.add.reduceat(values, sizes.cumsum() - sizes)
    np.testing.assert_array_equal(groups.sum(values), expected, strict=True)
    assert groups.sizes[groups._many[0]].min() == 5


def test_mini_batch_computes_products_for_all_group_sizes_in_one_chunk():
    groups = Groups(np.arange(40).repeat(np.arange(1, 41)))
    assert [len(chunk) for chunk in groups._runs(Groups.RUN_VALUES // 100)] == [39]
    assert [len(chunk) for chunk in groups._runs(1)] == [1] * 39
