"""Shared pieces of the SQL restatements (DuckDB dialect) that restate what the jobs compute."""

# Characters trimmed around a cell: space, tab, carriage return, line feed.
TRIM_CHARS = "' ' || chr(9) || chr(13) || chr(10)"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_REGEX = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"


def seeded_unit_sql(key: str, seed: int = 11) -> str:
    """u = first 8 hex digits of md5('<seed>:<key>') as an integer, divided by 2^32."""
    return f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0)"


def valid_rows_sql(table: str, sep: str, n_cells: int, header_marker: str | None = None,
                   binary_label: bool = False) -> str:
    """Valid lines of a delimited table as ``(line_id, cells, v)`` with ``v`` the doubles."""
    header = f"WHERE NOT contains(line, '{header_marker}')" if header_marker else ""
    label = "AND CAST(cells[1] AS DOUBLE) IN (0.0, 1.0)" if binary_label else ""
    return f"""
    SELECT * , list_transform(cells, lambda x: CAST(x AS DOUBLE)) AS v FROM (
        SELECT *, list_transform(string_split(line, '{sep}'), lambda x: trim(x, {TRIM_CHARS})) AS cells
        FROM {table} {header}
    ) WHERE len(cells) = {n_cells}
      AND list_bool_and(list_transform(cells, lambda x: regexp_full_match(x, {DECIMAL_REGEX})))
      {label}
    """


VALID_WINE = valid_rows_sql("wine_lines", ";", 12, header_marker="quality")
VALID_SONG = valid_rows_sql("song_lines", ",", 91)
VALID_CONVERSION = valid_rows_sql("conversion_lines", ",", 61, binary_label=True)


def scored_sql(tasks: tuple[str, ...]) -> str:
    """Deduplicated scored rows of the given tasks with label and prediction present."""
    task_list = ", ".join(f"'{t}'" for t in tasks)
    return f"""
    SELECT DISTINCT run_id, row_id, label, prediction FROM scored_rows
    WHERE task IN ({task_list}) AND label IS NOT NULL AND prediction IS NOT NULL
    """
