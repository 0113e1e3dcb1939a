"""Numeric expressions: observation means, exact MB rounding, null-last ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1_048_576
_SHIFT = 21  # 2 * BYTES_PER_MB == 2 ** 21


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_of(c: str | Column) -> Column:
    """Sum of the non-NULL values over their count, as DOUBLE; NULL when none.

    The sum is exact (decimal), so the result does not depend on the order in
    which partial sums are combined.
    """
    x = _col(c)
    return F.sum(x).cast("double") / F.count(x)


def mb_rounded(total_bytes: str | Column, factor: int = 1) -> Column:
    """bytes x factor in MB (1024^2 bytes), rounded half up to 4 places, as DECIMAL(18,4).

    round(b * f * 10^4 / 2^20) equals (b * k + 2^20) >> 21 with k = 2 * f * 10^4.
    Splitting b = hi * 2^21 + lo keeps every product inside 64 bits, so the
    result is exact for any realistic size, where a double or a rescaled
    decimal division could round twice.
    """
    b = _col(total_bytes).cast("bigint")
    k = 2 * factor * 10_000
    hi = F.shiftright(b, _SHIFT)
    lo = b - F.shiftleft(hi, _SHIFT)
    tail = F.shiftright(lo * F.lit(k) + F.lit(BYTES_PER_MB), _SHIFT)
    ten_thousandths = hi.cast("decimal(38,0)") * F.lit(k).cast("decimal(38,0)") + tail.cast("decimal(38,0)")
    return (ten_thousandths / F.lit(10_000)).cast("decimal(18,4)")


def null_last_key(cols: list[str]) -> Column:
    """A struct that orders rows by `cols` ascending with NULLs last, column by column.

    Spark orders NULL first inside structs, so each value is preceded by an
    is-NULL flag. `min` over this struct picks the row a NULLS LAST sort puts first.
    """
    parts = []
    for c in cols:
        parts.append(F.col(c).isNull().alias(f"{c}__null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)
