"""Composed jobs: landed feeds to panel, features, models and reports.

Each job function takes ``(spark, data_dir)`` where ``data_dir`` holds the
landed feeds as ``<name>.parquet``, and returns a DataFrame.  Jobs that the
pipeline stores write their table under the session's output root
(``tessera.workspace``) and return the stored table.
"""
