"""Batch jobs for loads, models, audits, histories, tables, ratings and forecasts."""
