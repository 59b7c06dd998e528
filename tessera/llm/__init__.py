"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns).  Operators take and return Spark DataFrames; the
functions of signature ``(spark, data_dir)`` apply them to the ``documents``
table of a folder and return one row per document.
"""
