"""Column expressions for rendering HTML and SVG."""

import html
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, format_string, lit, replace


def escape_html(text: Column) -> Column:
    """Escape HTML special characters."""
    for char in "&<>\"'":
        text = replace(text, lit(char), lit(html.escape(char)))
    return text


def render_template(template: str, **values: Column | str | float) -> Column:
    """Replace each ``{name}`` placeholder with its HTML-escaped value; nulls render as empty.

    ``{name:.1f}`` formats a number with ``format_string``, and ``{name!m}`` inserts raw markup.
    """
    parts = []
    for literal_text, name, format_spec, conversion in Formatter().parse(template):
        parts.append(lit(literal_text))
        if format_spec:
            parts.append(format_string(f"%{format_spec}", lit(values[name])))
        elif name:
            value = lit(values[name]).cast("string")
            parts.append(value if conversion == "m" else escape_html(value))
    return concat_ws("", *parts)
