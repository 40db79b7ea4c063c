"""Fuzzy c-means clustering of 2-D points with fuzziness exponent 2 (Bezdek, 1981)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starweave.functions.vectors import argmax
from starweave.sources.storage import materialize

GRID_CELLS = 200

# Floor on squared distance, so a point on a centre gets full membership without dividing by zero.
_MIN_DISTANCE = 1e-30


@dataclass(frozen=True)
class FuzzyClusters:
    """A fuzzy c-means model over two `features`, with `centres` sorted by first coordinate."""

    features: Sequence[str]
    centres: np.ndarray
    iterations: int = 0

    def with_memberships(
        self, points: DataFrame, output_col: str = "memberships"
    ) -> DataFrame:
        """Add each point's cluster memberships, inversely proportional to squared distance."""
        inverse_distances = []
        for centre in self.centres.tolist():
            diffs = [
                f"({f} - {value!r}D)"
                for f, value in zip(self.features, centre, strict=True)
            ]
            squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
            inverse_distances.append(
                f"1 / greatest({squared_distance}, {_MIN_DISTANCE}D)"
            )
        total = " + ".join(inverse_distances)
        memberships = ", ".join(f"{expr} / ({total})" for expr in inverse_distances)
        return points.withColumn(output_col, F.expr(f"array({memberships})"))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add `memberships` and `cluster_no`, the cluster with the highest membership."""
        return self.with_memberships(points).withColumn(
            "cluster_no", argmax("memberships")
        )


def fit_fuzzy_clusters(
    points: DataFrame,
    features: tuple[str, str],
    bounds: tuple[float, float],
    n_clusters: int = 3,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> FuzzyClusters:
    """Fit fuzzy c-means, stopping when the L2 norm of the membership change is below `tolerance`.

    Each iteration is one aggregation over the distinct points. To converge quickly, the centres are
    initialized by clustering a histogram of the points on a fixed grid over both features' `bounds`.
    """
    weighted_points = materialize(
        points.groupBy(*features).agg(count("*").alias("weight"))
    )
    model = FuzzyClusters(
        features,
        _init_centres_from_histogram(weighted_points, features, bounds, n_clusters),
    )
    prev_model = model
    for iteration in range(1, max_iterations + 1):
        weight_exprs = [f"weight * now[{c}] * now[{c}]" for c in range(n_clusters)]
        squared_change = " + ".join(
            f"(now[{c}] - was[{c}]) * (now[{c}] - was[{c}])" for c in range(n_clusters)
        )
        change, *centres = (
            prev_model.with_memberships(
                model.with_memberships(weighted_points, "now"), "was"
            )
            .selectExpr(
                f"sqrt(sum(weight * ({squared_change})))",
                *(
                    f"sum({weight_expr} * {feature}) / sum({weight_expr})"
                    for weight_expr in weight_exprs
                    for feature in features
                ),
            )
            .first()
        )
        if change is None or (prev_model is not model and change < tolerance):
            break
        prev_model = model
        model = FuzzyClusters(
            features, np.reshape(centres, (n_clusters, -1)), iteration
        )
    return FuzzyClusters(
        features, model.centres[model.centres[:, 0].argsort()], model.iterations
    )


def _init_centres_from_histogram(
    weighted_points: DataFrame,
    features: Sequence[str],
    bounds: tuple[float, float],
    n_clusters: int,
) -> np.ndarray:
    grid = [
        F.expr(f"width_bucket({f}, {bounds[0]}, {bounds[1]}, {GRID_CELLS})")
        for f in features
    ]
    means = [F.expr(f"sum(weight * {f}) / sum(weight) AS {f}") for f in features]
    cells = (
        weighted_points.groupBy(grid)
        .agg(F.sum("weight").alias("mass"), *means)
        .toArrow()
    )
    if not cells.num_rows:
        return np.zeros((n_clusters, len(features)))
    counts = cells["mass"].to_numpy()
    coords = np.array([cells[f].to_numpy() for f in features])
    quantiles = (np.arange(n_clusters) + 0.5) / n_clusters
    centres = np.quantile(coords, quantiles, axis=1)
    for _ in range(1000):
        inverse_distances = 1 / np.square(coords - centres[:, :, None]).sum(
            axis=1
        ).clip(min=_MIN_DISTANCE)
        weights = counts * np.square(inverse_distances / inverse_distances.sum(axis=0))
        prev_centres = centres
        centres = weights @ coords.T / weights.sum(axis=1, keepdims=True)
        if np.abs(centres - prev_centres).max() < 1e-7:
            break
    return centres
