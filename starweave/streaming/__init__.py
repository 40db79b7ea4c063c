"""Structured Streaming versions of the jobs whose input arrives incrementally."""
