"""Jobs that train rating models."""
