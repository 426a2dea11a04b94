"""Exact rounding of means and shares to two places, half away from zero.

``round(avg(x), 2)`` rounds twice (the average is first cut to a fixed scale), which
can turn an exact ...4999 into ...5. These helpers work on exact integer sums instead:
the mean in hundredths is ``(2 * |U| + 10^16 * n) div (2 * 10^16 * n)`` where ``U`` is
the sum in units of 10^-18, and the share in hundredths is
``(2 * 10^4 * count + total) div (2 * total)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _div(num: Column, den: Column) -> Column:
    """Exact integral division (SQL ``div``) of two non-negative exact numbers."""
    return F.call_function("div", num, den)


def round_2dp(value: Column, target: str = "decimal(10,2)") -> Column:
    """Round a decimal half away from zero and cast (ANSI: overflow fails)."""
    return F.round(value, 2).cast(target)


def exact_mean_2dp(total: Column, n: Column, target: str = "decimal(10,2)") -> Column:
    """Exact ``total / n`` rounded half away from zero to 2 places; null when n is 0.

    ``total`` must be a sum of values with at most 18 decimal places, below 10^18.
    """
    total = total.cast("decimal(37,18)")
    whole, one = F.floor(F.abs(total)).cast("decimal(19,0)"), F.lit(Decimal(10**18))
    units = (whole * one).cast(_WIDE) + ((F.abs(total) - whole).cast("decimal(18,18)") * one).cast(_WIDE)
    n_wide, step = n.cast(_WIDE), F.lit(Decimal(10**16))
    magnitude = _div(units * F.lit(2) + n_wide * step, n_wide * step * F.lit(2))
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed.cast("decimal(36,0)") * F.lit(Decimal("0.01"))).cast(target))


def exact_share_2dp(count: Column, total: Column, target: str = "decimal(5,2)") -> Column:
    """Exact ``100 * count / total`` rounded half away from zero to 2 places."""
    c, t = count.cast(_WIDE), total.cast(_WIDE)
    hundredths = _div(c * F.lit(20000) + t, t * F.lit(2))
    return F.when(total > 0, (hundredths.cast("decimal(36,0)") * F.lit(Decimal("0.01"))).cast(target))
