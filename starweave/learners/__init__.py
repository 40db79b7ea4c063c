"""General-purpose learners that predict `rating` from a few numeric feature columns.

Each is a dataclass of hyperparameters whose `fit(training, features)` returns a `Regressor`. Rows
are keyed by `row_id`. `library.LEARNERS` registers the learners by name for use in stacking.
"""
