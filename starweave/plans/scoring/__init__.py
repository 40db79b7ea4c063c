"""Jobs that use the models saved by an earlier run."""
