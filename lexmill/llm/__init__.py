"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns one row per input row, including duplicates, preserves the
input columns, and overwrites any that share a name with one of its output columns.
"""
