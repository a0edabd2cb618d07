"""Predefined queries over a directory of raw tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Those that publish tables also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``*_SQL`` constant next to a query is its equivalent in plain DuckDB SQL, and the tests
compare their results.
"""
