"""Built-in queries over a study's data folder, each a function of ``(spark, data_dir)``.

The folder contains Parquet tables: ``readings`` (the union of earlier downloads, including
duplicates), ``new_readings`` (downloads not yet merged), ``export_files`` (raw exports, one file
per row), ``downloads`` and ``sleep_diary``. Queries that also write tables accept an ``out``
folder, which defaults to scratch space that lasts for the lifetime of the application.
"""
