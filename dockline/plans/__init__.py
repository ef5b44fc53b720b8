"""The jobs.  Every public job takes ``(spark, tables_dir)`` and returns a DataFrame."""
