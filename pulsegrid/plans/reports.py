"""Write the tables for the load report and the daily summary report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import reports
from pulsegrid.operators.quality import qc_counts, require_rows
from pulsegrid.schema import READING_KEY
from pulsegrid.session import run_concurrently, materialize
from pulsegrid.sources.tables import has_table, read_table, write_table, write_tables


def write_load_report(
    readings: DataFrame, folder: str, counts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write the three load report tables and return them by name. Duplicates are counted once.

    Pass precomputed ``qc_counts`` as ``counts`` to avoid recomputing them.
    """
    require_rows(readings, "the stacked table", READING_KEY)
    if counts is None:
        counts = materialize(
            qc_counts(readings.select(*READING_KEY).distinct()), "counts"
        )
    builders = {
        "overview": lambda: reports.load_overview(counts, len(readings.columns)),
        "rows_per_participant": lambda: reports.rows_per_participant(counts),
        "participants_per_type": lambda: reports.participants_per_type(counts),
    }

    def write_section(name: str) -> tuple[str, DataFrame]:
        return name, write_table(builders[name](), folder, f"load_{name}")

    return dict(
        run_concurrently(
            readings.sparkSession, *(partial(write_section, name) for name in builders)
        )
    )


def write_daily_report(
    spark: SparkSession, daily_folder: str, folder: str
) -> dict[str, DataFrame]:
    """Write the daily report tables and return them by name.

    The report summarises ``daily_all_simple`` in ``daily_folder``. Missing variables are skipped,
    as is wear time if the folder has no ``daily_adherence`` table.
    """
    daily = read_table(spark, daily_folder, "daily_all_simple")
    require_rows(daily, "daily_all_simple", ["date"])
    adherence = None
    if has_table(spark, daily_folder, "daily_adherence"):
        adherence = read_table(spark, daily_folder, "daily_adherence")
    tables = {
        "daily_overview": reports.daily_overview(daily),
        "participant_days": reports.participant_day_counts(daily, adherence),
        "participant_medians": reports.participant_medians(daily),
        "missingness": reports.missingness(daily),
        "daily_histograms": reports.daily_histograms(daily, adherence),
    }
    stored = write_tables(tables, folder)
    histograms = reports.participant_histograms(
        stored["participant_days"], stored["participant_medians"]
    )
    return stored | write_tables({"participant_histograms": histograms}, folder)
