"""Built-in queries over a dataset directory, each a function of ``(spark, data_dir)``.

Inputs are never modified. Queries that write data use a sandbox lake and return the output read back from it. Where a
result can be expressed in SQL, ``sql/`` contains an independent DuckDB implementation named after the query.
"""
