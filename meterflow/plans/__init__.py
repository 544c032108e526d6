"""Batch jobs of the meter pipeline, each a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<table>.parquet``; every job that
stores tables writes them to a fresh namespace under the shared folder named
by ``spark.checkpoint.dir`` and returns what it stored, read back.
"""
