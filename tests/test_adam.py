import tracemalloc

import numpy as np

from starweave.models.adam import adam_step, init_moments


def test_adam_step_matches_update_rule_without_copying_layer():
    rng = np.random.default_rng(0)
    expected = rng.normal(size=(901, 500))
    first_moment = 0
    second_moment = 0
    state = init_moments({"layer": expected.copy()})
    for step in (1, 2, 3):
        gradient = rng.normal(size=expected.shape)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = 0.01 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        expected -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        tracemalloc.start()
        adam_step(state, "layer", gradient, 0.01)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < gradient.nbytes / 2
    np.testing.assert_allclose(state["layer"], expected, atol=1e-12)
