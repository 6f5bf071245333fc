"""Analyses of the prepared data, implemented as DataFrame transformations."""
