"""Text preprocessing for language model training: extract, filter, deduplicate, tokenize and pack.

Each operator is a module that takes and returns DataFrames. ``queries`` applies them to stored
tables. The rest of kinfold doesn't depend on this package.
"""
