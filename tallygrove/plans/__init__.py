"""Predefined jobs over the tables in ``sources.tables``, grouped by topic.

A job is a function that takes a Spark session and a data directory and returns its result. Jobs
that also persist state, models or reports write them to ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Rerun a job with the same ``out_dir`` to resume it. If
a job's result can be expressed in plain SQL, the equivalent query (in the DuckDB dialect) is
stored alongside it under the job's name.
"""
