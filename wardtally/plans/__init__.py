"""Batch jobs.

Each job takes a SparkSession and a data directory and returns its result. Jobs that write output
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where
possible, a ``<job>.sql`` file next to the job's module gives the equivalent query in plain SQL.
"""
