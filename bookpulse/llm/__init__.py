"""Preparation of text corpora for language-model training: deduplication,
filtering, scoring, mixing, tokenising, web archives and text extraction.

Each module holds one operator over DataFrames; `queries` applies them to the
tables of a data folder. Nothing else in the library depends on this package.
"""
