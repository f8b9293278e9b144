"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and a thin
query ``(spark, root)`` that applies it to a whole table stored under ``root``.
"""
