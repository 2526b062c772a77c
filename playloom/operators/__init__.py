"""Reusable DataFrame transformations for building jobs."""
