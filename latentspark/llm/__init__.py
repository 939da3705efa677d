"""Preparing text corpora for language models: de-duplication, tokenizing, filtering, scoring,
web archives and vector search, each as Spark jobs over DataFrames.

Operators take a DataFrame and column names and return a DataFrame; ``jobs`` applies them to
the tables of a warehouse folder.
"""
