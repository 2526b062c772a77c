"""Expose every job and report as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. To choose the output folder, call the
underlying job in ``playloom.plans`` or ``playloom.streaming``, or use the command line.

The ``*_sql`` modules contain equivalent DuckDB SQL queries. The tests compare the results of both implementations.
"""
