"""Declarative data quality checks, evaluated together in as few passes as possible."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from stayledger.functions.sql import literal, literals, aliased_columns


@dataclass(frozen=True)
class Check:
    """Counts the rows matching ``condition`` or, if ``repeats`` is set, the duplicated ``column`` values among them."""

    name: str
    column: str
    condition: str
    repeats: bool = False


def not_null(column: str) -> Check:
    return Check("not_null", column, f"{column} IS NULL")


def unique(column: str) -> Check:
    return Check("unique", column, f"{column} IS NOT NULL", repeats=True)


def accepted_values(column: str, values: Iterable[str]) -> Check:
    return Check("accepted_values", column, f"{column} NOT IN ({literals(values)})")


def relationships(column: str, match: str) -> Check:
    """Check referential integrity. ``match`` is a column of the left-joined parent table that is null for orphans."""
    return Check("relationships", column, f"{column} IS NOT NULL AND {match} IS NULL")


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per check and ``by`` group, with ``check_name``, ``column_name`` and ``failures``.

    Checks are independent, and those with no failures are included. Each row also has the group's maximum of each
    ``latest`` column. Runs one pass per column checked for duplicates; row-level checks share the first pass.
    """
    first_key = next((check.column for check in checks if check.repeats), None)
    checks_by_key: dict[str | None, list[Check]] = {}
    for check in checks:
        checks_by_key.setdefault(
            check.column if check.repeats else first_key, []
        ).append(check)
    return reduce(
        DataFrame.unionByName,
        (
            _run_checks_single_pass(df, key_checks, key, by, latest)
            for key, key_checks in checks_by_key.items()
        ),
    )


def _run_checks_single_pass(
    df: DataFrame,
    checks: Sequence[Check],
    key: str | None,
    by: Sequence[str],
    latest: Sequence[str],
) -> DataFrame:
    checks_by_alias = {f"_check_{i}": check for i, check in enumerate(checks)}
    latest_aggs = {name: f"max({name})" for name in latest}
    count_aggs = {
        alias: f"count_if({check.condition})"
        for alias, check in checks_by_alias.items()
    }
    counts_df = df.groupBy(*by, *([key] if key else [])).agg(
        *aliased_columns(**count_aggs, **latest_aggs)
    )
    if key:
        total_aggs = {
            alias: f"count_if({alias} > 1)" if check.repeats else f"sum({alias})"
            for alias, check in checks_by_alias.items()
        }
        counts_df = counts_df.groupBy(*by).agg(
            *aliased_columns(**total_aggs, **latest_aggs)
        )
    stack_rows = [
        f"{literal(check.name)}, {literal(check.column)}, coalesce({alias}, 0)"
        for alias, check in checks_by_alias.items()
    ]
    unpivot_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check_name, column_name, failures)"
    return counts_df.selectExpr(*by, unpivot_sql, *latest)
