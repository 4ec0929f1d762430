"""Exact money arithmetic.

Money stays in decimals from the scan to the final rounding: sums of
``quantity * unit_price`` are exact, and ratios are divided as decimals and
rounded half away from zero (Spark's ``round`` on decimals) before being cast
to double for output. Operands are narrowed to ``decimal(24, s)`` before a
division so that the quotient keeps at least twelve fractional digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Line amount ``quantity * unit_price`` as an exact decimal (NULL when the price is)."""
    return F.col(quantity) * F.col(price)


def _narrow(col: Column, scale: int) -> Column:
    # Counts fit decimal(18,0); money sums fit decimal(24,2). Narrow operands keep
    # many fractional digits in the quotient (Spark trims the scale of wide ones).
    precision = 18 if scale == 0 else 24
    return col.cast(f"decimal({precision},{scale})")


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    places: int,
    *,
    factor: int = 1,
    scale: int = 2,
) -> Column:
    """``round(factor * numerator / denominator, places)`` as a double.

    ``scale`` is the number of decimal places of the operands (0 for counts, 2
    for money). The division is exact in decimals and the rounding is half away
    from zero; the result is NULL when the denominator is zero or NULL.
    """
    num = _narrow(numerator, scale)
    if factor != 1:
        num = F.lit(factor).cast(f"decimal({len(str(abs(factor)))},0)") * num
    quotient = F.try_divide(num, _narrow(denominator, scale))
    return F.round(quotient, places).cast("double")


def round_money(col: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and cast it to ``decimal(38,2)``."""
    return F.round(col, places).cast(MONEY)
