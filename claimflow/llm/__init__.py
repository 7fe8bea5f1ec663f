"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of texts; ``queries`` applies
them to a folder of Parquet tables.
"""
