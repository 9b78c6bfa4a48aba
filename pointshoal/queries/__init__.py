"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries read the tables defined in ``sources.tables`` and ignore rows without finite coordinates.
Intermediate output is written to shared scratch storage. Queries expressible in plain SQL have an
equivalent ``..._SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
