"""The jobs. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_from`` functions beside them take DataFrames, so they can run on any source."""
