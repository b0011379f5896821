"""SQL expressions for monetary totals and safe division."""

from parcelmart.model.spec import MONEY_TOTAL_TYPE


def money(amount: str) -> str:
    """Cast an amount to the monetary total type, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL_TYPE})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide and round half up to 2 decimal places; return null unless the denominator is positive.

    Uses decimal division with a scale of 16, because a double can round the wrong way on a tie
    such as 1.005.
    """
    quotient = (
        f"CAST({numerator} AS decimal(22,2)) / CAST({denominator} AS decimal(20,2))"
    )
    return f"CASE WHEN ({denominator}) > 0 THEN round({quotient}, 2) END"


def percentage(numerator: str, denominator: str) -> str:
    """Compute a percentage as a double, with the same rounding and null handling as `ratio`."""
    return f"CAST({ratio(f'100 * ({numerator})', denominator)} AS double)"


def share(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double, or null unless the denominator is positive."""
    return f"CASE WHEN ({denominator}) > 0 THEN CAST({numerator} AS double) / CAST({denominator} AS double) END"
