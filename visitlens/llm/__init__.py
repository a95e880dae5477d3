"""Operators that turn a table of documents into training data for language models.

Each module holds one operator over DataFrames with at least `doc_id` and `text`; extra columns
are ignored unless the operator says that it keeps them. `jobs` applies the operators to a
folder of tables.
"""
