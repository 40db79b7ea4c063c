"""Tuned hyperparameters for the bias and factor models: Learning(rate, penalty) per term."""

from __future__ import annotations

from dataclasses import replace

from starweave.models.base import Learning
from starweave.models.factor_training import FactorTrainer, ImplicitFactorTrainer
from starweave.models.time_biases import TimeBiasTrainer


def build_uniform_trainer(
    rank: int, learning: Learning, **kwargs: object
) -> FactorTrainer:
    """Build a biased matrix factorisation trainer with the same rate and penalty for all terms."""
    return FactorTrainer(
        user_bias=learning, movie_bias=learning, factors=learning, rank=rank, **kwargs
    )


TIME_BASELINE = TimeBiasTrainer(
    epochs=20,
    user_bias=Learning(0.003, 0.03),
    user_drift=Learning(0.00001, 50),
    day_bias=Learning(0.003, 0.0005),
    movie_bias=Learning(0.002, 0.03),
    bin_bias=Learning(0.00005, 0.1),
)
BIASED_MF = build_uniform_trainer(500, Learning(0.005, 0.02), epochs=50)
MINIBATCH_MF = replace(
    BIASED_MF, rank=200, epochs=20, batch_rows=10_000, track_training_error=True
)
CLIPPED_MF = build_uniform_trainer(24, Learning(0.015, 0.04), epochs=20, clipped=True)
SVDPP = ImplicitFactorTrainer(
    rank=200,
    epochs=40,
    decay=0.8,
    user_bias=Learning(0.007, 0.005),
    movie_bias=Learning(0.007, 0.005),
    factors=Learning(0.007, 0.015),
    deviation=0.014,
)
MINIBATCH_SVDPP = ImplicitFactorTrainer(
    rank=100,
    epochs=20,
    batch_rows=1000,
    track_training_error=True,
    user_bias=Learning(0.005, 0.02),
    movie_bias=Learning(0.005, 0.02),
    factors=Learning(0.005, 0.02),
    implicit_deviation=0.1,
)
TIME_SVDPP = ImplicitFactorTrainer(
    rank=100,
    epochs=30,
    decay=0.9,
    user_bias=Learning(0.007, 0.005),
    user_drift=Learning(0.00002, 10),
    day_bias=Learning(0.007, 0.005),
    movie_bias=Learning(0.007, 0.005),
    bin_bias=Learning(0.007, 0.005),
    factors=Learning(0.02, 0.03),
    factor_drift=Learning(0.00002, 10),
    deviation=0.01,
)
TIME_SVDPP_DAY_FACTORS = ImplicitFactorTrainer(
    rank=20,
    epochs=10,
    user_bias=Learning(0.007, 0.03),
    user_drift=Learning(0.00002, 4),
    day_bias=Learning(0.007, 0.03),
    movie_bias=Learning(0.007, 0.03),
    bin_bias=Learning(0.002, 0.1),
    factors=Learning(0.008, 0.0015),
    factor_drift=Learning(0.00001, 50),
    day_factors=Learning(0.004, 0.01),
    implicit_deviation=0.1,
)
