"""Preparation of text corpora for training language models.

Each module is one operator from DataFrame to DataFrame, with the query that runs
it over a folder of tables. Nothing else in the library depends on this package.
"""
