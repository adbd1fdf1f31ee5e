"""Reference implementations of each query in plain DuckDB SQL over the input tables.

The statements favour simplicity over scalability and require a UTC session. Tests compare the Spark
jobs' results against them. There is one directory per query module. A statement can reference any
other SQL file by name as a table and apply the macros below to a column.
"""

import re
from functools import cache
from importlib import resources

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?"
)

_MACROS = {
    "EXACT": "@::VARCHAR::DECIMAL(38, 18)",
    "AS_INSTANT": f"""if(regexp_full_match(trim(@, ' '), '{_ISO_TIMESTAMP_PATTERN}'),
        try_cast(trim(@, ' ') AS TIMESTAMPTZ), NULL)""",
    "AS_DATE": r"""if(regexp_full_match(trim(@, ' '), '\d{4}-\d\d-\d\d'),
        try_cast(trim(@, ' ') AS DATE), NULL)""",
    "JSON_TEXT": "if(json_type(body, '@') = 'VARCHAR', body ->> '@', NULL)",
    "JSON_INTEGER": """if(json_type(body, '@') IN ('BIGINT', 'UBIGINT'),
        try_cast(body ->> '@' AS BIGINT), NULL)""",
    "JSON_NUMBER": """if(json_type(body, '@') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (body ->> '@') IN ('NaN', 'Infinity', '-Infinity'),
        try_cast(body ->> '@' AS DOUBLE), NULL)""",
}


@cache
def _load_sql_files() -> dict[str, str]:
    directories = [
        entry for entry in resources.files(__name__).iterdir() if entry.is_dir()
    ]
    sql_files = [
        file
        for directory in directories
        for file in directory.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_files
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Return the statement in <name>.sql with macros expanded and referenced statements inlined.

    `FROM a(b := c)` inlines statement `a`, substituting statement `c` for table `b`.
    """
    return _expand_statement(name, {})


def _expand_statement(name: str, overrides: dict[str, str]) -> str:
    def expand_table_reference(match: re.Match) -> str:
        keyword, table_name, old, new = match.groups()
        if table_name in overrides:
            remaining_overrides = {
                table: overrides[table] for table in overrides.keys() - {table_name}
            }
            return f"{keyword} (\n{_expand_statement(overrides[table_name], remaining_overrides)}\n)"
        if table_name not in _load_sql_files():
            return match[0]
        return f"{keyword} (\n{_expand_statement(table_name, overrides | ({old: new} if old else {}))}\n)"

    macro_pattern = rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)"
    sql = re.sub(
        macro_pattern,
        lambda m: _MACROS[m[1]].replace("@", m[2]),
        _load_sql_files()[name],
    )
    return re.sub(
        r"\b(FROM|JOIN) (\w+)(?:\((\w+) := (\w+)\))?", expand_table_reference, sql
    )
