import tracemalloc

import numpy as np

from starweave.functions.arrays import logistic, sum_by, to_table
from starweave.models.item_autoencoder import user_gradients
from starweave.operators.block_arrays import Block, nest_rows


def test_user_gradients_do_not_allocate_a_vector_per_rating():
    rng = np.random.default_rng(0)
    n_hidden = 50
    ids = np.arange(400)
    user = np.sort(rng.integers(0, len(ids), 60_000))
    movie = rng.integers(0, len(ids), 60_000)
    rating = rng.integers(1, 6, len(user)).astype(np.float32)
    decoder, hidden, preactivation_grads = (
        rng.random((3, len(ids), n_hidden), np.float32) - 0.5
    )
    ratings = nest_rows(
        to_table(user_id=user, movie_id=movie, rating=rating, held=user < 0), ids
    )
    user_columns = {"ratings": ratings, "decoder": decoder, "bias": 0 * decoder[:, 0]}
    users = to_table(
        block=0 * ids, user_id=ids, n_ratings=np.bincount(user), **user_columns
    )
    block = Block(
        users,
        {"movie": to_table(movie_id=ids, hidden=hidden, by_input=preactivation_grads)},
    )

    tracemalloc.start()
    gradients = user_gradients(block, n_hidden)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < hidden[movie].nbytes

    normalized_rating = (rating - 1) / 4
    output = logistic((decoder[user] * hidden[movie]).sum(axis=1))
    delta = ((output - normalized_rating) * output * (1 - output))[:, None]
    per_rating_grads = np.hstack(
        [
            preactivation_grads[movie] * normalized_rating[:, None],
            hidden[movie] * delta,
            delta,
        ]
    )
    np.testing.assert_allclose(
        gradients, sum_by(user, per_rating_grads, len(ids)), atol=1e-4
    )
