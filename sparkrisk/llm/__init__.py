"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and the
job that applies it to a folder of tables, ``job(spark, data_dir)``.
"""
