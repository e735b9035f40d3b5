"""Queries for the load report, the daily summary report and their tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsegrid.operators import reports
from pulsegrid.operators.beats import daily_adherence
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.daily import daily_features, daily_simple
from pulsegrid.plans import pages
from pulsegrid.plans.reports import write_daily_report, write_load_report
from pulsegrid.queries.inputs import load_observations, output_folder
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.session import materialize, create_scratch_folder
from pulsegrid.sources.tables import read_table, write_tables


def _write_report_inputs(
    spark: SparkSession, data_dir: str, folder: str, sensors: Sensors
) -> list[DataFrame]:
    """Write and return the simple daily and adherence tables, which reports read repeatedly."""
    observations = load_observations(spark, data_dir)
    tables = {
        "daily_all_simple": daily_simple(observations, sensors=sensors),
        "daily_adherence": daily_adherence(observations, sensor=sensors.beats),
    }
    return list(write_tables(tables, folder).values())


def load_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the readings table's size, rows per participant and participants per data type."""
    readings = read_table(spark, data_dir, "readings")
    return union_by_name(
        table.select(lit(section), "*").toDF("section", "item", "value", "sort_order")
        for section, table in write_load_report(
            readings, output_folder(spark, out)
        ).items()
    )


def daily_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Write all tables of the daily summary report and return its overview."""
    folder = output_folder(spark, out)
    _write_report_inputs(spark, data_dir, folder, sensors)
    return write_daily_report(spark, folder, f"{folder}/report")["daily_overview"]


def render_reports(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Render both reports as pages with tables and charts, and return the rendered items."""
    folder = output_folder(spark, out)
    _write_report_inputs(spark, data_dir, folder, sensors)
    return pages.render_reports(
        read_table(spark, data_dir, "readings"), folder, f"{folder}/report"
    )


def participant_days(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Count observed days and valid wear days per participant."""
    observations = load_observations(spark, data_dir)
    adherence = daily_adherence(observations, sensor=sensors.beats)
    return reports.participant_day_counts(
        daily_simple(observations, sensors=sensors), adherence
    )


def participant_medians(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute median daily steps, heart rate, stress and beat count per participant."""
    observations = load_observations(spark, data_dir)
    return reports.participant_medians(daily_simple(observations, sensors=sensors))


def missingness(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Summarize missing values in the main daily variables."""
    return reports.missingness(
        daily_simple(load_observations(spark, data_dir), sensors=sensors)
    )


def daily_histograms(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Bin participant-days by steps, heart rate, stress, beat count and wear percentage."""
    folder = create_scratch_folder(spark, "daily")
    daily, adherence = _write_report_inputs(spark, data_dir, folder, sensors)
    return reports.daily_histograms(daily, adherence)


def participant_histograms(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Bin participants by observed days, valid days and their four daily medians."""
    folder = create_scratch_folder(spark, "daily")
    daily, adherence = _write_report_inputs(spark, data_dir, folder, sensors)
    return reports.participant_histograms(
        reports.participant_day_counts(daily, adherence),
        reports.participant_medians(daily),
    )


def describe_features(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute summary statistics for every detailed daily feature."""
    daily = materialize(
        daily_features(load_observations(spark, data_dir), sensors=sensors), "daily"
    )
    return reports.describe_features(daily)
