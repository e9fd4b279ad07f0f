"""Runnable jobs.

A job is a function ``job(spark, data_dir, output_dir=None)`` that returns its result as a DataFrame. It
reads its input tables from ``data_dir`` and never modifies them. If ``output_dir`` is given, it resumes from
the state that earlier jobs stored there; otherwise it starts with no state and uses temporary storage.

Each ``*_sql`` module reimplements the corresponding jobs in DuckDB SQL, and tests check that the results match.
"""
