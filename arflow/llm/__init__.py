"""Preparation of language-model training text: scoring, cleaning, deduplication, packing and search.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing else in the library imports this package.
"""
