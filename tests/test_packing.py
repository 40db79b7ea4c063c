"""Tests for binary list serialization and its use in passing user state between epochs."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starweave.functions.arrays import to_table
from starweave.functions.packing import pack_lists, unpack_lists
from starweave.models import presets
from starweave.operators import user_blocks
from starweave.operators.block_arrays import Block, nest_rows
from starweave.operators.splits import dated_rows
from starweave.operators.user_blocks import UserBlocks

RATING_TYPE = pa.struct(
    {"movie_id": pa.int64(), "rating": pa.float32(), "held": pa.bool_()}
)


@pytest.mark.parametrize("start", [0, 1, 3, 4])
@pytest.mark.parametrize(
    "lists",
    [
        pa.array([[1.5], [], [2.0, -3.0], []], pa.list_(pa.float32())),
        pa.array(
            [[(1, 2.0, True)], [], [(None, 4.0, False), (2**62 + 1, None, None)], []],
            pa.list_(RATING_TYPE),
        ),
    ],
    ids=["numbers", "structs"],
)
def test_list_packing_round_trip(lists, start):
    assert unpack_lists(pack_lists(lists[start:]), lists.type) == lists[start:]
    assert (
        unpack_lists(pa.chunked_array([pack_lists(lists)[start:]]), lists.type)
        == lists[start:]
    )


def test_user_state_is_serialized_between_epochs_without_changing_the_model(
    planted, monkeypatch
):
    trainer = replace(presets.TIME_SVDPP, rank=4, epochs=2)
    dtypes = []
    original_map = UserBlocks.map

    def spy_map(blocks, users, *args, **kwargs):
        dtypes.append({dtype for _, dtype in users.dtypes})
        return original_map(blocks, users, *args, **kwargs)

    def map_without_packing(blocks, *args, packs=False, **tables):
        return original_map(blocks, *args, **tables)

    models = []
    for map_fn in (spy_map, map_without_packing):
        monkeypatch.setattr(UserBlocks, "map", map_fn)
        models.append(trainer.fit(dated_rows(planted)))
    assert "binary" in dtypes[-1] and not any(
        dtype.startswith("array") for dtype in dtypes[-1]
    )
    for table in ("users", "movies", "user_days"):
        actual, expected = (sorted(getattr(model, table).collect()) for model in models)
        assert actual == expected


def test_user_state_is_packed_into_few_rows_per_block_between_epochs(
    planted, monkeypatch
):
    row_counts, original_map = [], UserBlocks.map

    def spy_map(blocks, users, *args, **kwargs):
        row_counts.append(users.count())
        return original_map(blocks, users, *args, **kwargs)

    monkeypatch.setattr(UserBlocks, "map", spy_map)
    replace(presets.TIME_SVDPP, rank=4, epochs=1).fit(dated_rows(planted))
    assert row_counts[-1] < row_counts[0] / 10


def test_block_deserializes_from_out_of_order_chunks(monkeypatch):
    monkeypatch.setattr(user_blocks, "PIECE_BYTES", 100)
    ids = np.arange(6)
    ratings = to_table(
        user_id=ids, movie_id=2**60 + ids % 2, rating=ids / 2, held=ids == 1
    )
    users = to_table(
        block=0 * ids, user_id=ids, n_ratings=ids**0, ratings=nest_rows(ratings, ids)
    )
    block = Block(users, {})
    movie_indices = block.remembered("places", lambda b: b.axis("movie").index)
    chunks = user_blocks._split_into_chunks(
        0, block.to_bytes(block.with_columns(bias=ids / 4))
    )
    restored = user_blocks._deserialize_block(chunks[::-1], {}, {})
    assert (
        restored.users["bias"].to_pylist() == (ids / 4).tolist()
        and restored.held == block.held
    )
    np.testing.assert_array_equal(
        restored.remembered("places", pytest.fail), movie_indices
    )
    for column in ("user_id", "movie_id", "rating"):
        np.testing.assert_array_equal(restored[column], block[column], strict=True)
