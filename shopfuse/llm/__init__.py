"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and a thin job
``job(spark, tables_folder) -> DataFrame`` that applies it to a whole table.
"""
