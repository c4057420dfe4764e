"""Predefined jobs that run on a directory of input tables.

Every job is a function `(spark, tables_dir) -> DataFrame`. Jobs that write data also accept
`output`, which defaults to a new directory under `spark.checkpoint.dir`. Jobs that parse unvalidated JSON first call
`session.prepare_for_json`. Companion `*_sql` modules define the equivalent DuckDB reference queries; the
tests compare their results with the Spark output.
"""
