"""Jobs that render the loading and daily summary reports as HTML pages for study staff."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, format_string, lit, row_number

from pulsegrid.operators import charts
from pulsegrid.operators.charts import ChartLabels
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.reports import (
    OVERVIEW_METRICS,
    REPORTED_VARIABLES,
    VALID_DAY_PERCENT,
)
from pulsegrid.plans.reports import write_daily_report, write_load_report
from pulsegrid.schema import DATA_TYPE, PARTICIPANT, WEAR_PERCENT
from pulsegrid.session import run_concurrently, materialize
from pulsegrid.sources.storage import Location

_DAYS = "Participant-days"
_PEOPLE = "Participants"

# Labels for the daily page's histograms, in display order.
HISTOGRAM_LABELS = {
    "n_days": ChartLabels("How many days participants have", "Days with data", _PEOPLE),
    "steps_sum_24hr": ChartLabels("Steps, day by day", "Steps in a day", _DAYS),
    "median_steps": ChartLabels(
        "Steps on a typical day", "Median of daily steps", _PEOPLE
    ),
    "hr_mean_24hr": ChartLabels(
        "Heart rate, day by day", "Mean beats per minute", _DAYS
    ),
    "median_hr": ChartLabels(
        "Heart rate on a typical day", "Median of daily means", _PEOPLE
    ),
    "stress_mean_24hr": ChartLabels("Stress, day by day", "Mean stress level", _DAYS),
    "median_stress": ChartLabels(
        "Stress on a typical day", "Median of daily means", _PEOPLE
    ),
    "n_nonmissing_bbi": ChartLabels(
        "Beat intervals, day by day", "Intervals in a day", _DAYS
    ),
    "median_bbi_rows": ChartLabels(
        "Beat intervals on a typical day", "Median daily count", _PEOPLE
    ),
    WEAR_PERCENT: ChartLabels(
        "Wear time, day by day", "Percent of the day worn", _DAYS
    ),
    "n_valid_days": ChartLabels(
        "How many valid days participants have",
        f"Days worn {VALID_DAY_PERCENT}% or more",
        _PEOPLE,
    ),
}

_PAGE_HEADER = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"><title>{title}</title><style>{style}</style></head>
<body><h1>{title}</h1>
"""
_PAGE_FOOTER = "</body></html>\n"


def render_reports(readings: DataFrame, daily_folder: str, folder: str) -> DataFrame:
    """Write ``loading.html`` and ``daily.html`` with their tables to ``folder``, replacing any.

    They describe the ``stacked`` readings and the simple daily table in ``daily_folder``; it is an
    error if either is missing or empty. Returned is one row per ``report`` and item shown, with its
    ``position`` on the page and the columns that `pulsegrid.operators.charts` describes.
    """
    if not folder:
        raise ValueError("No folder was given for the reports")
    spark = readings.sparkSession
    loading, daily = run_concurrently(
        spark,
        lambda: write_load_report(readings, folder),
        lambda: write_daily_report(spark, daily_folder, folder),
    )
    pages = run_concurrently(
        spark,
        lambda: write_load_page(loading, folder),
        lambda: write_daily_page(daily, folder),
    )
    return union_by_name(pages)


def write_load_page(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Draw the tables of `write_load_report` as ``loading.html``, and return its items."""
    columns = {"What": col("item"), "How many": col("value")}
    row_count_labels = ChartLabels(
        "Rows of each participant", "Rows without repeats", "Participant"
    )
    data_type_labels = ChartLabels(
        "Participants with each data type", _PEOPLE, "Data type"
    )
    bar_charts = {
        "rows_per_participant": (row_count_labels, PARTICIPANT, "n_rows"),
        "participants_per_type": (data_type_labels, DATA_TYPE, "n_participants"),
    }
    items = [
        charts.render_table(
            tables["overview"], "overview", "Overview", col("sort_order"), columns
        ),
        *(
            charts.render_bar_chart(tables[item], item, *spec)
            for item, spec in bar_charts.items()
        ),
    ]
    return _write_page(
        union_by_name(items),
        ["overview", *bar_charts],
        folder,
        "loading",
        "Loading report",
    )


def write_daily_page(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Render the `write_daily_report` tables to ``daily.html``, and return the page's items."""
    overview = charts.render_table(
        tables["daily_overview"],
        "overview",
        "Overview",
        array_position(lit(list(OVERVIEW_METRICS)), col("metric")),
        {"What": col("metric"), "Value": col("value")},
    )
    missingness = charts.render_table(
        tables["missingness"],
        "missingness",
        "Missing values",
        array_position(lit(list(REPORTED_VARIABLES)), col("variable")),
        {
            "Variable": col("variable"),
            "Days with a value": col("n_nonmissing"),
            "Days without": col("n_missing"),
            "Percent missing": format_string("%.1f", "pct_missing"),
        },
    )
    bins = union_by_name([tables["daily_histograms"], tables["participant_histograms"]])
    items = union_by_name(
        [overview, charts.render_histograms(bins, HISTOGRAM_LABELS), missingness]
    )
    order = ["overview", *HISTOGRAM_LABELS, "missingness"]
    return _write_page(items, order, folder, "daily", "Daily summaries")


def _write_page(
    items: DataFrame, order: Sequence[str], folder: str, report: str, title: str
) -> DataFrame:
    """Write and return the non-empty items, streamed via the driver because a page is one file."""
    sort_key = array_position(lit(list(order)), col("item"))
    position = row_number().over(Window.partitionBy("report").orderBy(sort_key))
    page_items = materialize(
        items.where("n_entries > 0").withColumn("report", lit(report)), "items"
    )
    page_items = page_items.select(
        "report",
        "item",
        position.alias("position"),
        "kind",
        "n_entries",
        "total",
        "html",
    )
    body = (f"{row.html}\n" for row in page_items.orderBy("position").toLocalIterator())
    header = _PAGE_HEADER.format(title=title, style=charts.STYLE)
    page = Location(items.sparkSession, folder) / f"{report}.html"
    page.write_text(chain([header], body, [_PAGE_FOOTER]))
    return page_items
