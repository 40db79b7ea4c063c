"""Jobs that fit a single general-purpose learner."""
