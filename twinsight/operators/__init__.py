"""Reusable DataFrame transformations that jobs are built from."""
