"""Readers and writers: input tables, text formats, shared storage and published output."""
