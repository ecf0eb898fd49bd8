"""Batch jobs.

Each job takes a SparkSession and ``source``, the input table directory, and returns a DataFrame.
Jobs that write also take ``root``, the target lake, which defaults to a new lake in the shared
directory. The logic lives in DataFrame transformations defined alongside the job that calls them.
"""
