"""Structured Streaming jobs.

Each job's ``start`` runs it on any streaming DataFrame and returns the active query. When restarted with
the same ``output_dir``, a job resumes from its checkpoint with exactly-once semantics. Functions that take
``(spark, data_dir)`` stream a table's current contents through a job and return its output.
"""
