"""Operators that prepare text corpora for training language models.

Each module holds one operator over ordinary DataFrames. They read only the
columns named in their signature, so tables may carry any further columns.
``jobs`` applies the operators to a folder of Parquet tables.
"""
