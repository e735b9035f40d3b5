"""Queries that inspect the raw exports in ``export_files``."""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.sources import exports
from pulsegrid.sources.tables import read_table


def _load_exports(spark: SparkSession, data_dir: str) -> exports.Exports:
    return exports.open_archive(read_table(spark, data_dir, "export_files"))


def locate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the header row of each export file and report files that have none."""
    return exports.locate_headers(_load_exports(spark, data_dir))


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in each sensor's export files, with valid, unique names."""
    return exports.export_columns(_load_exports(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that silently become null when cast to a numeric type."""
    return exports.coercion_audit(_load_exports(spark, data_dir))
