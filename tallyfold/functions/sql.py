"""Spark SQL string builders for wide projections.

Every ``Column`` method is a call into the JVM. An expression repeated across hundreds of columns is much faster to
build as a SQL string, which is sent to the JVM only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats are typed as doubles because Spark parses a bare ``0.1`` as a decimal."""
    if value is None:
        return "null"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_literal(values: Iterable[str | float | None], element_type: str) -> str:
    """Format values as a SQL array literal with the given element type."""
    return f"cast(array({', '.join(map(literal, values))}) as array<{element_type}>)"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({expr}) < double('inf'), {expr}, null)"
