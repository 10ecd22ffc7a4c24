"""Readers and writers for tables, file folders, model checkpoints and stored pair sets."""
