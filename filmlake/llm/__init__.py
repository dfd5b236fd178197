"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and a job of
``(spark, folder)`` that applies it to the ``documents`` table of a folder.
"""
