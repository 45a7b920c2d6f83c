"""Column expressions: UTC time handling, NaN-safe numerics, JSON helpers."""

from quotelake.functions.numeric import (
    is_missing,
    is_number,
    nan_to_null,
    pct_change,
    pct_return,
    pearson,
    positive_zero,
)
from quotelake.functions.time import (
    epoch_millis_to_ts,
    format_utc,
    lit_date,
    lit_utc,
    parse_utc,
    utc_date,
    utc_hour,
    utc_midnight,
)

__all__ = [
    "epoch_millis_to_ts",
    "format_utc",
    "is_missing",
    "is_number",
    "lit_date",
    "lit_utc",
    "nan_to_null",
    "parse_utc",
    "pct_change",
    "pct_return",
    "pearson",
    "positive_zero",
    "utc_date",
    "utc_hour",
    "utc_midnight",
]
