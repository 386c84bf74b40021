"""railspark: railway network, timetable and booking analytics on Spark.

The package is organised in layers:

* ``railspark.schema`` and ``railspark.db`` declare the ten snapshot tables,
  their keys and references, and load them as a :class:`~railspark.db.RailDB`.
* ``railspark.functions`` holds column expressions shared by the operators
  (text fields, weekday and time arithmetic, request-log ordering).
* ``railspark.sources`` parses raw text drops, writes ``.dat`` text and moves
  tables over JDBC.
* ``railspark.operators`` are pure functions from DataFrames to DataFrames:
  trip searches, network summaries, integrity checks, bulk booking, expiry
  and sketches.
* ``railspark.streaming`` runs the change-driven jobs as Structured Streaming
  queries with checkpoints.
* ``railspark.plans`` are runnable jobs over a directory of Parquet tables,
  one function ``(spark, data_dir)`` per job.
"""

__version__ = "0.1.0"
