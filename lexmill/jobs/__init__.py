"""Runnable jobs.

A job is a function ``(spark, data_dir, *, options) -> DataFrame``. It reads its input tables from
``data_dir`` and returns its result. A job that also writes tables, models or reports takes an
``output_dir``; see ``sources.outputs.job_output``.

Most modules have a companion ``*_sql`` module that computes the same results in DuckDB SQL. It is an
independent, single-node reference implementation that the tests compare each job's output against.
"""
