"""Helpers for the small numeric DataFrames used in learner tests."""

import numpy as np

from starweave.functions.arrays import to_table


def table(spark, **columns):
    """Create a DataFrame from `columns`, prepending a 0-based `row_id` unless one is provided."""
    n_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        to_table(**{"row_id": np.arange(n_rows)} | columns)
    ).coalesce(2)


def collect_predictions(model, df, col_name="pred"):
    """Collect one column of the model's predictions as a NumPy array, sorted by `row_id`."""
    return model.predict(df).toArrow().sort_by("row_id")[col_name].to_numpy()
