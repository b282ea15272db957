"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with reference
implementations in plain DuckDB SQL. These give the tests' expected results and need not scale.
"""
