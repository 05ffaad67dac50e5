"""Batch jobs and reports over a folder of tables (one ``<name>.parquet`` per table).

Each report is a function ``(spark, tables_dir) -> DataFrame``; jobs that write
somewhere do so and return what they wrote, read back from the target.
"""
