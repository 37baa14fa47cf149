"""Operators that prepare training text: deduplication, quality, mixing, extraction, formatting and sharding.

Each module holds one operator on DataFrames and the query that applies it
to a folder of tables.
"""
