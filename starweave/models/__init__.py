"""Rating models and trainers. Fitted models store parameters in DataFrames and predict via joins."""
