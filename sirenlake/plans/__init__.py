"""Batch jobs that write data: fetching, loading, merging, reporting and archive maintenance.

Functions that take ``(spark, data_dir)`` run a job on the input tables and return its output. They write
to ``out_dir`` or, if it is not given, to a new folder under ``spark.checkpoint.dir``.
"""
