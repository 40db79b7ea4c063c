import tracemalloc

import numpy as np

from starweave.functions.arrays import to_table
from starweave.models import presets
from starweave.operators.block_arrays import Block, nest_rows


def test_implicit_step_does_not_allocate_a_vector_per_rating():
    rng = np.random.default_rng(0)
    trainer = presets.SVDPP
    ids = np.arange(400)
    user = np.sort(rng.integers(0, len(ids), 30_000))
    movie = rng.integers(0, len(ids), 30_000)
    ratings = nest_rows(to_table(user_id=user, movie_id=movie, held=user < 0), ids)
    users = to_table(
        block=0 * ids, user_id=ids, n_ratings=np.bincount(user), ratings=ratings
    )
    block = Block(users, {})
    user_grads = np.ones((len(ids), trainer.rank), np.float32)
    state = trainer.load(block) | {
        "epoch": 0,
        "strain.movie_implicit_factors": 0.0 * ids,
    }

    tracemalloc.start()
    trainer._step_implicit(block, state, np.arange(len(user)), user_grads, 0.0 * ids)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < user_grads[user].nbytes / 2
    expected = trainer.factors.rate * np.bincount(
        movie, np.bincount(user)[user] ** -0.5
    )
    np.testing.assert_allclose(
        state["movie_implicit_factors"][:, 0], expected, rtol=0.01
    )
