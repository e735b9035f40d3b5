"""Render report tables as self-contained HTML tables and SVG charts, without JavaScript.

Each function returns one row per ``item``, with its ``kind``, ``n_entries`` (the number of rows,
bars or bins), ``total`` (the sum of a chart's counts) and ``html``.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    array_position,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    greatest,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
)

from pulsegrid.functions.markup import render_template

# Chart layout in pixels: plot area size, margins, bar spacing and character width.
_WIDTH, _HEIGHT = 560, 220
_LEFT, _TOP, _RIGHT, _BOTTOM = 90, 10, 50, 50
_BAR_PITCH, _LETTER_WIDTH = 18, 8
_TICK_FRACTIONS = (0, 0.25, 0.5, 0.75, 1)

_FIGURE_TEMPLATE = f"""<figure id="{{item}}"><figcaption>{{title}}</figcaption>
<svg role="img" width="{{width}}" height="{{height}}"><title>{{title}}</title>
<g transform="translate({_LEFT} {_TOP})">
{{marks!m}}
<path class="axis" d="M0 0V{{bottom}}H{_WIDTH}"/>{{ticks!m}}
<text class="x label" x="{_WIDTH // 2}" y="{{bottom}}" dy="40">{{x_label}}</text>
<text class="y label" transform="translate({20 - _LEFT} {{middle}}) rotate(-90)">{{y_label}}</text>
</g></svg></figure>"""
_X_TICK_TEMPLATE = '<text class="x" x="{x}" y="{bottom}" dy="18">{value}</text>'
_Y_TICK_TEMPLATE = '<text text-anchor="end" x="-6" y="{y}" dy="4">{value:,d}</text>'
_BAR_TEMPLATE = """<rect y="{y}" width="{width:.1f}" height="14"/>\
<text x="{width:.1f}" y="{y}" dx="6" dy="11"><tspan class="name">{label}</tspan> ({n:,d})</text>"""
_BIN_TEMPLATE = """<rect x="{x:.1f}" y="{y:.1f}" width="{width:.1f}" height="{height:.1f}">\
<title>{lower} to {upper}: {n:,d}</title></rect>"""
_TABLE_TEMPLATE = """<table id="{item}"><caption>{title}</caption>
<thead><tr>{headings!m}</tr></thead>
<tbody>
{rows!m}
</tbody></table>"""

STYLE = """
body { font: 15px/1.4 sans-serif; color: #1c2530; margin: auto; max-width: 60em; padding: 1em }
figure, table { margin: 2em 0 }
figure { overflow-x: auto }
caption, figcaption { font-weight: bold; text-align: left; margin-bottom: 0.5em }
table { border-collapse: collapse }
th, td { border-bottom: 1px solid #d5dae0; padding: 0.3em 0.8em; text-align: right }
th:first-child, td:first-child { text-align: left }
rect { fill: #3b74b0; stroke: white; stroke-width: 1 }
text { font-size: 12px; fill: #1c2530; white-space: pre }
.axis { fill: none; stroke: #7a8591 }
.x, .label { text-anchor: middle }
.name { font-family: monospace }
"""


class ChartLabels(NamedTuple):
    """A chart's title and axis labels."""

    title: str
    x_label: str
    y_label: str


def render_table(
    df: DataFrame,
    item: str,
    title: str,
    sort_key: Column,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Render the rows as an HTML table. ``columns`` maps each heading to its expression."""
    headings = concat(
        *(render_template("<th>{text}</th>", text=heading) for heading in columns)
    )
    cells = concat(
        *(
            render_template("<td>{value}</td>", value=value)
            for value in columns.values()
        )
    )
    entries = df.agg(_collect_sorted_entries(sort_key, cells.alias("cells")))
    rows_html = _render_entries(
        lambda row: render_template("<tr>{cells!m}</tr>", cells=row["cells"])
    )
    markup = render_template(
        _TABLE_TEMPLATE, item=item, title=title, headings=headings, rows=rows_html
    )
    return _build_report_item(entries, lit(item), "table", lit(None), markup)


def render_bar_chart(
    df: DataFrame, item: str, labels: ChartLabels, name: str, count: str
) -> DataFrame:
    """Render one horizontal bar per row in ``sort_order``, labelled with ``name`` and ``count``."""
    entries = df.agg(
        _collect_sorted_entries(
            "sort_order", col(name).alias("name"), col(count).alias("n")
        )
    )
    entries = entries.withColumn("most", array_max("entries.n"))
    max_count = col("most")

    def render_bar(entry: Column) -> Column:
        y = (entry["sort_order"] - 1) * _BAR_PITCH
        width = entry["n"] / max_count * _WIDTH
        return render_template(
            _BAR_TEMPLATE, y=y, width=width, label=entry["name"], n=entry["n"]
        )

    bottom = greatest(F.size("entries") * _BAR_PITCH, lit(_HEIGHT // 2))
    ticks = concat(
        render_template(_X_TICK_TEMPLATE, x=0, bottom=bottom, value=0),
        render_template(
            _X_TICK_TEMPLATE, x=_WIDTH, bottom=bottom, value=_format_number(max_count)
        ),
    )
    max_label_length = array_max(transform("entries.name", octet_length)) + length(
        _format_number(max_count)
    )
    label_cols = {key: lit(text) for key, text in labels._asdict().items()}
    markup = _render_figure(
        lit(item),
        label_cols,
        _render_entries(render_bar),
        ticks,
        bottom,
        max_label_length * _LETTER_WIDTH,
    )
    return _build_report_item(entries, lit(item), "bars", _sum_entry_counts(), markup)


def render_histograms(bins: DataFrame, labels: Mapping[str, ChartLabels]) -> DataFrame:
    """Render one chart for each `reports.histogram` ``variable`` listed in ``labels``."""
    entries = (
        bins.where(col("variable").isin(list(labels)))
        .groupBy("variable")
        .agg(
            _collect_sorted_entries("bin", "lower", "upper", "n"),
            F.max("n").alias("most"),
        )
    )
    max_count = col("most")
    width = _WIDTH / F.size("entries")

    def render_bin(entry: Column) -> Column:
        height = entry["n"] / max_count * _HEIGHT
        edges = {edge: _format_number(entry[edge]) for edge in ("lower", "upper")}
        position = {"x": entry["bin"] * width, "y": _HEIGHT - height}
        return render_template(
            _BIN_TEMPLATE, width=width, height=height, n=entry["n"], **position, **edges
        )

    x_min = array_min("entries.lower")
    x_max = array_max("entries.upper")
    ticks = concat(
        *(
            render_template(
                _X_TICK_TEMPLATE,
                x=fraction * _WIDTH,
                bottom=_HEIGHT,
                value=_format_number(x_min + fraction * (x_max - x_min)),
            )
            for fraction in _TICK_FRACTIONS
        ),
        render_template(_Y_TICK_TEMPLATE, y=_HEIGHT, value=0),
        render_template(_Y_TICK_TEMPLATE, y=0, value=max_count),
    )
    variable = col("variable")
    label_index = array_position(lit(list(labels)), variable).cast("int")
    label_cols = {
        key: element_at(lit(list(values)), label_index)
        for key, values in zip(ChartLabels._fields, zip(*labels.values()))
    }
    markup = _render_figure(
        variable, label_cols, _render_entries(render_bin), ticks, lit(_HEIGHT), lit(0)
    )
    return _build_report_item(
        entries, variable, "histogram", _sum_entry_counts(), markup
    )


def _collect_sorted_entries(*fields: Column | str) -> Column:
    """Aggregate the fields into an ``entries`` array of structs, sorted by the first field."""
    return sort_array(collect_list(struct(*fields))).alias("entries")


def _render_entries(render_entry: Callable[[Column], Column]) -> Column:
    return array_join(transform("entries", render_entry), "\n")


def _sum_entry_counts() -> Column:
    return aggregate("entries.n", lit(0).cast("long"), lambda acc, n: acc + n)


def _format_number(number: Column) -> Column:
    return call_function("format_number", number, lit("#,##0.#"))


def _render_figure(
    item: Column,
    label_cols: Mapping[str, Column],
    marks: Column,
    ticks: Column,
    bottom: Column,
    extra_width: Column,
) -> Column:
    size = {
        "width": extra_width + _LEFT + _WIDTH + _RIGHT,
        "height": bottom + _TOP + _BOTTOM,
    }
    layout = {"bottom": bottom, "middle": bottom / 2, **size}
    return render_template(
        _FIGURE_TEMPLATE, item=item, marks=marks, ticks=ticks, **label_cols, **layout
    )


def _build_report_item(
    entries: DataFrame, item: Column, kind: str, total: Column, markup: Column
) -> DataFrame:
    return entries.select(
        item.alias("item"),
        lit(kind).alias("kind"),
        F.size("entries").cast("long").alias("n_entries"),
        total.cast("long").alias("total"),
        markup.alias("html"),
    )
