"""Spelling literal values as Spark SQL text.

Word lists with thousands of entries are passed to the JVM as one SQL
expression, which is parsed once, instead of one remote call per literal.
"""

from __future__ import annotations

import math


def sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(x: float) -> str:
    if math.isnan(x) or math.isinf(x):
        return f"CAST('{x}' AS DOUBLE)"
    return f"{x!r}D"


def sql_in(var: str, words: list[str]) -> str:
    """``var IN (...)``; an empty list is never matched."""
    if not words:
        return "false"
    return f"{var} IN ({', '.join(sql_string(w) for w in words)})"


def sql_string_array(words: list[str]) -> str:
    return f"array({', '.join(sql_string(w) for w in words)})" if words else "CAST(array() AS ARRAY<STRING>)"


def sql_double_map(values: dict[str, float]) -> str:
    keys = sorted(values)
    if not keys:
        return "CAST(map() AS MAP<STRING, DOUBLE>)"
    return (f"map_from_arrays({sql_string_array(keys)}, "
            f"array({', '.join(sql_double(float(values[k])) for k in keys)}))")


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
