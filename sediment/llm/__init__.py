"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them to a folder of
Parquet tables. Large intermediate results are staged in the folder named by
``spark.checkpoint.dir``, so a lost executor repeats only the work after the last staged table.
"""
