"""Named jobs: each reads the tables it needs from a folder of tables and returns a DataFrame.

Functions take ``(spark, tables_dir, **parameters)``; the folder holds one ``<name>.parquet``
per table. Jobs that write take explicit output paths.
"""
