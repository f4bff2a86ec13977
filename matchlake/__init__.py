"""Spark ETL that turns JSON football competition snapshots into validated tables and analytics."""

__version__ = "0.1.0"
