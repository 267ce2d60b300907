"""Training-data preparation: tokens, duplicates, languages, quality, archives and search.

Every operator takes DataFrames and column names and returns only the columns its
docstring lists, so extra columns of the input can never clash with its own. Files of
public tokenizers are named by a path, which every executor must be able to read.
"""
