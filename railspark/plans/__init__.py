"""Runnable jobs: one function ``(spark, data_dir) -> DataFrame`` per job.

A job named ``x`` may keep beside it a constant ``X_SQL``: standard SQL over
the tables registered as views under their own names, stating exactly the
rows the job returns. The test suite compares the two.
"""
