"""Operators that turn raw documents and web pages into training data for language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the stored tables.
"""
