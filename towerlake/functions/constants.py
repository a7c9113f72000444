"""Bulk literal expressions. ``F.lit`` and ``isin`` make a JVM call per value, which is slow for hundreds of values."""

import json
from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def is_one_of(col_name: str, values: Iterable[date | int]) -> Column:
    """Build an ``IN`` predicate over the given dates or integers. Supports partition pruning."""
    literals = ", ".join(map(_to_sql_literal, sorted(values)))
    return expr(f"`{col_name}` IN ({literals})") if literals else lit(False)


def count_by_value(
    col_name: str, values: Iterable[date | int], condition: str = "true"
) -> Column:
    """Aggregate the rows matching the SQL condition into an array with one row count per value."""
    count_exprs = ", ".join(
        f"count_if(`{col_name}` = {_to_sql_literal(value)} AND {condition})"
        for value in values
    )
    return expr(f"array({count_exprs})")


def constant_array(values: np.ndarray) -> Column:
    """Build a literal array of doubles with any number of dimensions, e.g. for model parameters."""
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def _to_sql_literal(value: date | int) -> str:
    return f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
