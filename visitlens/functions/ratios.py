"""Share of a count in a total, rounded half-up to two decimals on the exact fraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(count: Column, total: Column) -> Column:
    """`count / total` rounded half-up to 2 places, as a double; null when `total` is 0.

    Integer arithmetic keeps the rounding exact: round(100 n / t) half-up equals
    floor((200 n + t) / (2 t)). Rounding the double quotient instead would turn 29/200 into
    0.14 on engines that round the binary value.
    """
    count = count.cast("long")
    total = total.cast("long")
    num = F.lit(200) * count + total
    den = F.nullif(F.lit(2) * total, F.lit(0))
    # num - (num mod den) is an exact multiple of den, so the division below is exact.
    hundredths = (num - F.pmod(num, den)) / den
    return (hundredths / F.lit(100)).cast("double")
