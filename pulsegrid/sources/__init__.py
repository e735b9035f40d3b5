"""Data sources and sinks: export files, Parquet tables and updatable stores."""
