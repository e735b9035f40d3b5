"""String expressions for export files: splitting lines, parsing fields and slugifying names."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit

from pulsegrid.functions.sql import literal

# Characters with the Unicode White_Space property; the highest code point is U+3000.
_WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)
_PADDING = literal(" \t")
LINE_END_PATTERN = r"\r\n|\r|\n"
# A field and its trailing comma. Paired quotes escape commas; an unmatched quote is a literal.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+),'
_NON_SLUG_PATTERN = "[^A-Za-z0-9]+"


def strip(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(expr(text), lit(_WHITE_SPACE))


def has_content(line: str) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return expr(f"trim(LEADING {_PADDING} FROM {line}) <> ''")


def split_lines(text: str, limit: int = -1) -> Column:
    """Split text on LF, CRLF or CR. With a limit, the last element contains the remainder."""
    return expr(f"split({text}, r'{LINE_END_PATTERN}', {limit})")


def split_fields(line: str) -> Column:
    """Split a CSV line into any number of unquoted, trimmed fields."""
    trim_field = f"field -> btrim(field, {_PADDING})"
    unquoted = f"""btrim(replace(substr(field, 2, length(field) - 2), '""', '"'), {_PADDING})"""
    return expr(f"""
        CASE
            WHEN contains({line}, '"') THEN transform(
                transform(regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}'), {trim_field}),
                field -> if(field LIKE '"%"', {unquoted}, field)
            )
            WHEN contains({line}, ' ') OR contains({line}, '\\t')
                THEN transform(split({line}, ','), {trim_field})
            ELSE split({line}, ',')
        END""")


def slugify(name: str, common: Sequence[str] = ()) -> Column:
    """Replace each run of characters other than ASCII letters and digits with one underscore.

    Names in ``common`` use a precomputed lookup, which is much cheaper than the regex.
    """
    replaced = f"regexp_replace({name}, '{_NON_SLUG_PATTERN}', '_')"
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN '{slugify_str(value)}'" for value in common
    )
    return expr(
        f"CASE {name} {when_clauses} ELSE {replaced} END" if common else replaced
    )


def slugify_str(name: str) -> str:
    """Slugify a Python string using the same rule as `slugify`."""
    return re.sub(_NON_SLUG_PATTERN, "_", name)
