"""Named jobs.  Each takes ``(spark, tables_dir)``, reads the Parquet tables
``weblog_lines``, ``feed_lines`` and ``tracked_pages`` under ``tables_dir``,
pins the session to UTC and returns the result as a DataFrame."""
