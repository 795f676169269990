"""Materialized models that are updated incrementally from new rows, without a full rebuild."""
