"""Operators for preparing text corpora: cleaning, deduplication, mixing, encoding, scoring and search.

Each module holds one operator over plain DataFrames; ``reports`` holds the
queries that apply them to a folder of tables.
"""
