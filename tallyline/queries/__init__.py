"""Named queries over a data folder that stores each table as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new scratch
folder. Where the result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the query provides a
simple reference implementation in DuckDB SQL, which the tests compare the query against.
"""
