"""Predefined jobs that run on a data directory containing the tables described in ``layout``.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
take an ``out_dir`` for their tables, topics and progress state, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in SQL, a constant next to the job holds
the equivalent DuckDB query, and the tests compare the two.
"""
