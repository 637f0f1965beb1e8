"""Readers and writers for raw files, tables, word lists and job output."""
