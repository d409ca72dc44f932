"""Batch jobs that read input tables from a folder, apply operators and return the result.

Every job takes ``(spark, tables)``; all other parameters have defaults. Jobs that write or publish
data also take ``output``. If it is omitted, the job does a trial run that writes to a new folder
under ``spark.checkpoint.dir``.
"""
