"""Preparation of text corpora for language-model training.

Filters, deduplication, tokenization and scoring of document tables, each as
a function from DataFrames to a DataFrame.
"""
