"""Helpers for quoting SQL values and applying SQL expressions to DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(texts: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(text) for text in texts)


def identifier(name: str) -> str:
    """Quote a column name so that spaces and dots from file headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def when(condition: str, value: str) -> str:
    """Return ``value`` if the condition is true, else null."""
    return f"CASE WHEN {condition} THEN {value} END"


def case_when(branches: Iterable[tuple[str, object]]) -> str:
    """Return the value of the first matching (condition, value) pair, else null."""
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches)
        + " END"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark pushes a ``where`` below a projection by inlining the definition of each referenced column,
    which would reparse a date for every reference. A generator of zero or one row is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _passes"
    ).drop("_passes")


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str, str],
    label: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and ``values`` entry, with its name in ``label`` and its result in ``value``."""
    entries = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in values.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(values)}, {entries}) AS ({label}, {value})"
    )
