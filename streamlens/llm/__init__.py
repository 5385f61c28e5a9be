"""Preparation of text corpora for training language models.

Every module holds one operator over DataFrames and, below it, the named job
``job(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
