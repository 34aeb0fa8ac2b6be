"""Reference queries in DuckDB SQL that the tests compare plan outputs against.

``NAME.sql`` is stored next to the plan ``NAME`` and reads the input tables as views. In a file,
``${other}`` expands to another file's query in parentheses, and ``${other x}`` also substitutes
``x`` for ``$input`` in the included file.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?: (\w+))?\}")


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def render_sql(name: str, input_name: str = "") -> str:
    """Return the named query with ``$input`` substituted and includes expanded recursively."""
    sql = (
        list_sql_files()[name].read_text(encoding="utf-8").replace("$input", input_name)
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_sql(match[1], match[2] or '')})", sql
    )
