"""Spark batch jobs with column-level lineage tracking."""

__version__ = "0.1.0"
