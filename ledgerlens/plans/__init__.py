"""Named jobs over a data folder: each reads the raw tables and runs operators.

Every job is a function ``(spark, data_dir) -> DataFrame``.  Where a job's result can be stated
as SQL, the module also holds that SQL (for DuckDB over the same tables) as a constant named
after what it computes; the tests compare the two.
"""
