"""Test HTML report content, rendering and input validation."""

from xml.etree import ElementTree

import pytest
from pyspark.errors import AnalysisException

from pulsegrid.cli import main
from pulsegrid.errors import InvalidInputError
from pulsegrid.operators.daily import daily_hr_simple
from pulsegrid.plans.pages import render_reports
from pulsegrid.queries import reports
from pulsegrid.queries.definitions import render_definition_sql
from pulsegrid.sources.tables import write_table
from tests.builders import HEART_RATE, make_readings_df, make_series
from tests.compare import assert_same, run_sql


@pytest.fixture(scope="module")
def rendered(spark, awkward_study, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pages")
    return (
        folder / "report",
        reports.render_reports(spark, awkward_study, str(folder)).toArrow(),
    )


def parse_html_body(path):
    page = path.read_text(encoding="utf-8")
    return ElementTree.fromstring(page[page.index("<body>") : page.index("</html>")])


def test_report_items_match_sql_definition(rendered, awkward_study):
    expected = run_sql(render_definition_sql("report_items"), awkward_study)
    assert_same(rendered[1].drop_columns("html"), expected)


@pytest.mark.parametrize("report", ["loading", "daily"])
def test_page_is_self_contained_and_renders_items_in_order(rendered, report):
    folder, items = rendered
    page_items = [
        row for row in items.sort_by("position").to_pylist() if row["report"] == report
    ]
    page = (folder / f"{report}.html").read_text(encoding="utf-8")
    assert "\n".join(row["html"] for row in page_items) in page
    assert not any(token in page for token in ("src=", "href=", "url(", "<script"))
    for row in page_items:
        element = ElementTree.fromstring(row["html"])
        if row["kind"] == "table":
            assert len(element.findall("tbody/tr")) == row["n_entries"]
        else:
            assert len(element.findall(".//rect")) == row["n_entries"]
            assert element.findtext("figcaption")
            assert all(
                element.findtext(f".//text[@class='{axis} label']") for axis in "xy"
            )


def test_bar_heights_scale_with_counts_and_percentages_have_one_decimal(
    rendered, awkward_study
):
    body = parse_html_body(rendered[0] / "daily.html")
    bins = (
        run_sql(render_definition_sql("daily_histograms"), awkward_study)
        .sort_by("bin")
        .to_pandas()
    )
    for variable, counts in bins.groupby("variable")["n"]:
        heights = [
            float(bar.get("height"))
            for bar in body.findall(f"*[@id='{variable}']//rect")
        ]
        assert heights == pytest.approx(
            list(counts / counts.max() * max(heights)), abs=0.06
        )
    rendered_pcts = {
        row[0].text: row[3].text
        for row in body.findall("*[@id='missingness']/tbody/tr")
    }
    missingness = run_sql(
        render_definition_sql("missingness"), awkward_study
    ).to_pylist()
    assert rendered_pcts == {
        row["variable"]: f"{row['pct_missing']:.1f}" for row in missingness
    }


def test_report_escapes_participant_ids_and_omits_missing_features(spark, tmp_path):
    # Row counts keyed by synthetic IDs that would be parsed as markup if left unescaped.
    row_counts = {"</svg><script>x</script>": 4, "  a &amp; {b} '\"%s": 2, "zoë": 1}
    rows = [
        row
        for participant, n in row_counts.items()
        for row in make_series(HEART_RATE, "2024-01-01", [60] * n, participant)
    ]
    folder = str(tmp_path)
    stacked_df = write_table(make_readings_df(spark, rows), folder, "stacked")
    write_table(daily_hr_simple(stacked_df), folder, "daily_all_simple")
    (tmp_path / "daily.html").write_text("an earlier page " * 10_000)
    main(["report", f"--processed={folder}", f"--daily={folder}", f"--out={folder}"])

    chart = parse_html_body(tmp_path / "loading.html").find(
        "*[@id='rows_per_participant']"
    )
    assert [label.text for label in chart.iter("tspan")] == list(row_counts)
    assert [bar.get("width") for bar in chart.iter("rect")] == [
        "560.0",
        "280.0",
        "140.0",
    ]
    item_ids = [
        item.get("id")
        for item in parse_html_body(tmp_path / "daily.html").findall("*[@id]")
    ]
    assert item_ids == [
        "overview",
        "n_days",
        "hr_mean_24hr",
        "median_hr",
        "missingness",
    ]
    assert "earlier" not in (tmp_path / "daily.html").read_text()


def test_reports_require_output_folder_and_both_input_tables(spark, tmp_path):
    folder = str(tmp_path)
    stacked_df = make_readings_df(spark, make_series(HEART_RATE, "2024-01-01", [60]))
    with pytest.raises(ValueError, match="No folder"):
        render_reports(stacked_df, folder, "")
    with pytest.raises(InvalidInputError, match="stacked"):
        render_reports(stacked_df.limit(0), folder, folder)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        render_reports(stacked_df, folder, folder)
    assert not list(tmp_path.glob("*.html"))
