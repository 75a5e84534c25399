"""DuckDB reference SQL that defines each query's expected result independently of the Spark code.

A SQL file can select from another file by name and can use the macros below, e.g. ``trimmed{campo}``. The directive
``-- In place of <table>: <file>`` makes all of its dependencies read that file instead of the input table.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_WHITE_SPACE = r"[\t-\r\x85\pZ]"
_MACROS = {
    "trimmed": f"regexp_replace(@, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')",
    "filled": "nullif(trimmed{@}, '')",
    "collapsed": f"trim(regexp_replace(@, '{_WHITE_SPACE}+', ' ', 'g'))",
    "finite": "CASE WHEN isfinite(@) THEN @ END",
    "number": r"finite{try_cast(regexp_extract(@, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)}",
    "spaced": "number{replace(replace(trimmed{@}, ' ', ''), chr(160), '')}",
    "localized": "spaced{replace(@, ',', '.')}",
    "whole": "try_cast(trunc(@) AS BIGINT)",
    "utc": "make_timestamp(epoch_us(@))",
}


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def build_expected_sql(name: str) -> str:
    """Build a single statement over the input tables, with all dependencies as common table expressions."""
    files = find_sql_files()
    table_overrides = re.findall(
        r"^-- In place of (\w+): (\w+)$",
        files[name].read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    files |= {table: files[override] for table, override in table_overrides}
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])) & set(files)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in sql_by_name
        ]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def expand_macros(sql: str) -> str:
    """Expand all macros in the statement, innermost first."""
    innermost_macro = re.compile(rf"\b({'|'.join(_MACROS)})\{{([^{{}}]*)\}}")
    while innermost_macro.search(sql):
        sql = innermost_macro.sub(
            lambda match: _MACROS[match[1]].replace("@", match[2]), sql
        )
    return sql
