"""The queries' results stated independently, as plain DuckDB SQL over the tables. Tests compare the two.

``NAME.sql``, beside the code of its query, states the query or intermediate result ``NAME``. A first line
``-- uses: a, b`` makes other statements available to it under their names.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


@cache
def sql_files() -> dict[str, Traversable]:
    areas = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    found = (
        file for area in areas for file in area.iterdir() if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file for file in found}


def get_sql_statement(name: str) -> str:
    """The self-contained SQL for ``name``."""
    text = sql_files()[name].read_text(encoding="utf-8")
    header = re.match(r"-- uses: (.*)\n", text)
    if header is None:
        return text
    parts = ",\n".join(
        f"{part} AS (\n{get_sql_statement(part)})" for part in header[1].split(", ")
    )
    return f"WITH {parts}\nSELECT * FROM (\n{text[header.end() :]})\n"
