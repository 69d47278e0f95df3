"""Ordered validation rules. A condition that evaluates to null does not count as a failure."""

from collections.abc import Iterable
from dataclasses import dataclass

from stayledger.functions.sql import case_when


@dataclass(frozen=True)
class Rule:
    """A validation rule that fails when ``condition`` is true. ``condition`` and ``reason`` are SQL expressions."""

    number: int
    condition: str
    reason: str


def first_failure_reason(rules: Iterable[Rule]) -> str:
    """Build SQL for the reason of the first failed rule, or null if the row passes all rules."""
    return case_when((rule.condition, rule.reason) for rule in rules)


def first_failed_rule(rules: Iterable[Rule]) -> str:
    """Build SQL for the number of the first failed rule, or null if the row passes all rules."""
    return case_when((rule.condition, rule.number) for rule in rules)


def passes_all_rules(rules: Iterable[Rule]) -> str:
    """Build a SQL predicate that is true if the row passes all rules."""
    return f"({first_failed_rule(rules)} IS NULL)"


def all_failed_rules(rules: Iterable[Rule]) -> str:
    """Build SQL for the comma-separated numbers of all rules the row fails, such as ``4,7,10``."""
    return (
        "concat_ws(',', "
        + ", ".join(f"if({rule.condition}, '{rule.number}', NULL)" for rule in rules)
        + ")"
    )
