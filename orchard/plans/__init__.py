"""Ready-to-run jobs: each binds the tables of a data folder to operators.

Every job is a function ``(spark, data_dir) -> DataFrame``.  Jobs that produce tables
also write them under the session's shared checkpoint folder and return the written
table.  Where a job's result can be stated in SQL, a ``*_SQL`` constant beside it gives
that statement over views named after the tables; the tests compare the two.
"""
