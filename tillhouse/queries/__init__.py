"""Predefined jobs over a directory of exported input tables. Each is a function of ``(spark, data_dir)``.

A job that needs stored state builds it in a new warehouse under ``spark.checkpoint.dir``. The
``sql`` directory holds reference queries in plain DuckDB SQL, which the tests compare with each job's output.
"""
