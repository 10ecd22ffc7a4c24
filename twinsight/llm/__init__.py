"""Preparing text for language-model training: extract, filter, deduplicate, score and mix.

Each operator is a module of functions from DataFrames to DataFrames. A table of documents needs
``doc_id`` and ``text``. Where an operator returns its input rows, their other columns pass through,
and a result column replaces an input column of the same name. ``queries`` applies the operators
to a data folder, and ``kernels`` holds the NumPy that runs inside tasks.
"""
