"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of files as a stream, keeps its aggregate in Spark's
state store (partitioned by key across ``spark.sql.shuffle.partitions``) and
adds the keys that a micro-batch changes to a result log. Progress lives in the
checkpoint folder, so a stopped job resumes where it left off: a file is
never read twice and never skipped.
"""
