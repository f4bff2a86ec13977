"""Reusable DataFrame operators for building plans."""
