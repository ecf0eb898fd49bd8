"""Transactional Parquet tables that support concurrent writers and row-level changes.

A table's state is a list of immutable files. A writer stages new files and their manifest in its
own directory, then commits by claiming the next entry in a small transaction log. Manifests and
deletion vectors are also Parquet tables, so Spark does all the work on them.

    <table>/definition                  initial schema, partition column, min/max stats columns
    <table>/log/<number>                one version: the writes that make up each partition
    <table>/indexes/<column>            secondary index mapping values to files
    <table>/writers/<write>             writer lease
    <table>/writes/<write>/data         data files, by zone and partition
    <table>/writes/<write>/manifest     one row per data file, with its min/max stats
    <table>/writes/<write>/deletions    deletion vectors: bitmaps of rows deleted from older files
    <table>/writes/<write>/changes      the deleted rows, for change feed consumers
    <table>/writes/<write>/scratch      the writer's intermediate tables

Writers require storage with atomic directory renames, such as HDFS or a POSIX file system.
"""
