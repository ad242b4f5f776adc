"""Money expressions.

Amounts land as doubles. Every amount is rounded to cents row by row before it is
summed, and sums run over exact decimals, so a comparison such as "paid covers
expected" never flips on binary floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(24,2)"


def round_money(amount: Column | str) -> Column:
    """Round to two decimals, halves away from zero, as ``DECIMAL(18,2)``. NULL stays NULL.

    Casting a double to a decimal rounds its shortest decimal form half-up (so
    100.005 gives 100.01), the same as ``round`` followed by a cast but without the
    per-row arbitrary-precision rounding; ``try_cast`` turns NaN or an overflow
    into NULL instead of failing the job.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.try_cast(MONEY)
