"""End-to-end batch jobs over a folder of tables.

Every job is a function ``(spark, tables_dir) -> DataFrame``: it reads the
tables it needs from ``tables_dir`` (``<name>.parquet`` each) and returns a
lazy result.  ``missive.cli`` runs any of them and writes the result.
"""
