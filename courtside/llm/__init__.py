"""Operators that prepare text for training language models.

Each module holds one operator over a ``documents``-shaped table (``doc_id``, ``text``
and any other columns) and a ``*_job(spark, tables_dir)`` function that applies it to the
whole table. Nothing else in the library imports this subpackage.
"""
