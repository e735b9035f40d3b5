"""Reference definitions of the queries in plain DuckDB SQL, not optimised for scale.

Tests compare each query with its definition. In a definition, ``{name}`` expands to another
definition as a subquery, and ``{name from other}`` does so with ``other`` as its observations.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)(?: from ([a-z_]+))?\}")


def render_definition_sql(
    name: str, *search_folders: Path, observations: str = "observations"
) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    paths = [folder / f"{name}.sql" for folder in (*search_folders, SQL_FOLDER)]
    template = next((path for path in paths if path.exists()), paths[-1]).read_text(
        encoding="utf-8"
    )

    def expand(placeholder: re.Match) -> str:
        included_name, source = placeholder.groups()
        if included_name == "observations":
            return f"(\n{render_definition_sql(observations, *search_folders)})"
        return f"(\n{render_definition_sql(included_name, *search_folders, observations=source or observations)})"

    return _PLACEHOLDER_PATTERN.sub(expand, template)
