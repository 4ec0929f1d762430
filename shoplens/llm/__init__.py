"""Preparing text for language-model training: filters, near-copy removal, tokens, mixing and search.

Each module holds one operator as a function of DataFrames; :mod:`shoplens.llm.queries`
applies them to a folder of tables. Nothing else in the library imports this package.
"""
