"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenloop.schema import FLAGS, VERSION_FORMAT


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long (0 on empty input)."""
    return F.count_if(cond).cast("long")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 (the scoring-library rule)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def pct2(num: Column, den: Column) -> Column:
    """100 x num / den, rounded half away from zero to two places, exactly.

    Works on integer counts: floor((20000 num + den) / (2 den)) / 100 is the exact rational
    rounding for num, den >= 0, so no binary floating point error can flip a half.
    """
    num = num.cast("long")
    den = den.cast("long")
    scaled = F.floor(F.try_divide(num * 20000 + den, den * 2))
    return (scaled.cast("double") / 100.0).alias("pct")


def timestamp_lit(ts: str) -> Column:
    """A UTC timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp(F.lit(ts))


def within(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts <= end``, both ends inclusive."""
    return (ts >= start) & (ts <= end)


def flag_sum(flags: Iterable[str] = FLAGS) -> Column:
    """Number of flags equal to 1 in a row, as an int."""
    terms = [F.when(F.col(f) == 1, 1).otherwise(0) for f in flags]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def unit_draw(key: Column, seed: int, salt: str) -> Column:
    """A uniform draw in [0, 1) that depends only on ``key``, ``seed`` and ``salt``.

    The draw comes from the first 52 bits of ``md5(salt:seed:key)``, so replays and
    repartitioning reproduce it exactly and independent salts give independent draws.
    """
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return bits.cast("double") / float(1 << 52)


def version_from_ts(ts: Column) -> Column:
    """Model version text ``yyyyMMdd_HHmmss`` of a timestamp (session time zone)."""
    return F.date_format(ts, VERSION_FORMAT)


def iso_micros(ts: Column) -> Column:
    """ISO-8601 text of a UTC timestamp with microseconds, e.g. 2025-01-06T07:26:33.383813."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def gauge_band(prob_positive: Column) -> Column:
    """Probability gauge band of P(positive): low below 30%, medium to below 70%, high from 70%."""
    pct = prob_positive * 100.0
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct < 30.0, "low")
        .when(pct < 70.0, "medium")
        .otherwise("high")
    )
