"""Named jobs: each reads a folder of raw tables and returns its result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and is
built only from the operators, so it can be re-aimed at any folder (or,
with the operators directly, at any DataFrames).
"""
