"""Text preparation for language model training: extraction, filtering, deduplication, mixing and sharding.

Operators that score or flag rows return the input with result columns added. A result column overwrites an input
column of the same name. All other columns pass through unchanged, regardless of their names.
"""
