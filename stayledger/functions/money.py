"""Currency conversion and monetary aggregates.

Amounts are doubles, but are summed as whole cents. Integer sums have no rounding error up to 2**53,
so a total is exact, and independent of partitioning, whenever a double can represent it to the cent.
Unlike with a decimal sum, an extreme amount cannot fail the job with an overflow.
"""

from stayledger.functions.numbers import finite_or_null

# Amounts that differ by no more than this tolerance are considered equal.
HALF_A_CENT = 0.005


def convert_currency(amount: str, rate: str) -> str:
    """Multiply ``amount`` by ``rate``, rounding half-even to cents; null if the rate is null or the result non-finite."""
    return finite_or_null(f"rint({amount} * {rate} * 100) / 100")


def sum_cents(amount: str, times: str | None = None) -> str:
    """Sum amounts in whole cents, optionally weighted by ``times``; null if all amounts are null."""
    return (
        f"sum(rint({amount} * 100) * {times})"
        if times
        else f"sum(rint({amount} * 100))"
    )


def sum_money(amount: str) -> str:
    """Sum amounts exactly to the cent; null if all amounts are null."""
    return f"({sum_cents(amount)} / 100)"
