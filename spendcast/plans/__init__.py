"""Batch jobs.

A job is a function ``(spark, data_dir, ...) -> DataFrame``; ``data_dir`` holds the input tables under
their standard names. Jobs that write files take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Functions named ``run_...`` do the same work on explicitly passed inputs.

Each ``*_sql`` module is a reference implementation of the corresponding job module in plain DuckDB SQL,
written step by step and without the Spark-side optimisations. The tests compare the two.
"""
