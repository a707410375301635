"""Preparing text corpora for training language models.

Each module holds one job: an operator over DataFrames with its own options,
and a query function ``(spark, folder)`` that applies it to a folder of tables.
"""
