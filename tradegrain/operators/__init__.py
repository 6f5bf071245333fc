"""Reusable DataFrame transformations for data preparation."""
