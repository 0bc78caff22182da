"""Preparing text for language models: deduplication, mixing, tokenising and classifying.

Each module holds one operator over DataFrames of documents (or vectors);
:mod:`ledgerspark.llm.jobs` applies them to the tables of a folder.  Nothing
else in the library imports this package.
"""
