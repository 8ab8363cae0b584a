"""Ratios computed in decimal arithmetic, so ties such as 0.125 always round away from zero.

Operands are SQL expressions over counts and sums. Division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(
    numerator: str, divisor: str, scale: int = 2, precision: int = 12
) -> Column:
    """Return ``numerator / divisor`` as a decimal; exact for integer divisors below 10^14."""
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(24,2)), CAST({divisor} AS DECIMAL(15,0)))"
    return expr(f"CAST({quotient} AS DECIMAL({precision},{scale}))")


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(f"100 * ({part})", total, precision=5)
