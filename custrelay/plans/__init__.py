"""Runnable jobs of ``(spark, tables_dir)`` that read the tables and compose operators."""
