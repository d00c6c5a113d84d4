"""Named queries over a directory of Parquet tables.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that write intermediate tables use a new directory under ``spark.checkpoint.dir``. To
choose the location, call the corresponding job in :mod:`cohortflow.jobs` instead.
"""
