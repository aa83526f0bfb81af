"""Whole batch jobs. Each takes (spark, data_dir) and returns its result DataFrame.

Beside a job whose result SQL can state, a ``*_SQL`` constant gives that result as a DuckDB
query over the same tables, used by the tests as an independent check.
"""
