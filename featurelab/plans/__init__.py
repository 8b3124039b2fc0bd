"""Jobs: the generic operators bound to concrete tables, one function per question.

Each job takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that also save tables take
an output folder; without one they write to a fresh folder under the
session's ``spark.checkpoint.dir``.
"""
