"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the input tables
under ``data_dir`` and returns its result as a DataFrame; jobs that store
tables or run streams write below the session's checkpoint folder."""
