"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)`.

Queries that write tables create a new warehouse under `spark.checkpoint.dir` and read their result
back from it. To manage your own warehouse, call `smogmill.plans` and `smogmill.streaming`
directly.

The `*_SQL` constant below each query is a naive reference implementation in DuckDB SQL over views
of the input tables. Tests compare each query against it. Nondeterministic columns, such as
surrogate keys and load timestamps, are omitted from the reference SQL.
"""
