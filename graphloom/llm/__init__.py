"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies them to a
folder of Parquet tables.
"""
