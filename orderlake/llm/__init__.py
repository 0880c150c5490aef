"""Operators that prepare text for training language models.

Each module holds one operator, a function from DataFrames to a DataFrame, and
the job ``(spark, source_dir) -> DataFrame`` that applies it to a corpus.
Documents are rows with an integer ``doc_id`` and a ``text``.
"""
