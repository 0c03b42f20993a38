"""Query entry points that expose each job as a ``(spark, data_dir) -> DataFrame`` function.

``data_dir`` is a directory containing the tables in ``schemas.TABLES``. Queries that publish a
release write it to the session's scratch space and read the result back. To persist the output,
call the job in ``plans`` or use the CLI.

The ``*_SQL`` constant next to each query is a reference implementation in DuckDB SQL that uses none
of the library's code. The tests compare the two results.
"""
