"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or
vectors; :mod:`ledgerline.llm.jobs` binds them to the stored tables.
"""
