"""Batch jobs. Each takes a session and the folder of input tables, and returns its result.

Jobs that store something also take an ``output_dir``. Beside each module stands a ``*_sql`` module
that states the same results in plain DuckDB SQL; the tests hold the jobs to it.
"""
