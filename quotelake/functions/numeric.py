"""Numeric column expressions shared by the analytics.

Spark runs in ANSI mode, where a division by zero raises. Every ratio here
goes through `try_divide`, so a zero base gives NULL instead of a failed job
or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tukey's rule: whiskers reach at most this many inter-quartile ranges past the box.
WHISKER_IQR = 1.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: Column | str, floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if floating else x.isNull()


def is_number(c: Column | str) -> Column:
    """A usable float: neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def positive_zero(c: Column) -> Column:
    """Turn -0.0 into +0.0 so that equal results compare and hash alike."""
    return c + F.lit(0.0)


def pct_return(first: Column | str, last: Column | str) -> Column:
    """(last - first) / first * 100; NULL when either is NULL or first is 0."""
    a, b = _col(first), _col(last)
    return positive_zero(F.try_divide(b - a, a) * F.lit(100.0))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """(current / previous - 1) * 100; NULL when either is NULL or previous is 0."""
    return positive_zero((F.try_divide(_col(current), _col(previous)) - F.lit(1.0)) * F.lit(100.0))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate over rows where both are non-NULL.

    NULL with fewer than two pairs or when either side has zero variance,
    where Spark's `corr` would give NaN.
    """
    a, b = _col(x), _col(y)
    both = a.isNotNull() & b.isNotNull()
    xa, yb = F.when(both, a), F.when(both, b)
    # Merging partial moments can leave a constant side a tiny variance, so compare its ends.
    varies = (F.min(xa) < F.max(xa)) & (F.min(yb) < F.max(yb))
    return F.when(varies, F.try_divide(F.covar_samp(xa, yb), F.stddev_samp(xa) * F.stddev_samp(yb)))
