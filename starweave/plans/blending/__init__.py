"""Jobs that validate, compare and blend predictions from multiple models."""
