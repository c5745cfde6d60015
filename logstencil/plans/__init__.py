"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)``."""
