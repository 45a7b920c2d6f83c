"""Row rules applied before bronze: valid rows load, the rest are quarantined.

A row continues when its price is a non-negative number, its item
timestamp has the exact `yyyy-MM-dd HH:mm:ss` form, and the asset name it
will carry in silver (the ticker for history rows) and its source are set.
Rejected rows keep every bronze column plus the names of the rules broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import parse_utc

HISTORY = "history"
ACCEPTED, QUARANTINE = "accepted", "quarantine"


def _rules(feed: str) -> list[tuple[str, Column]]:
    price = F.col("price_usd")
    name = F.col("ticker") if feed == HISTORY else F.col("asset_name")
    return [
        ("price_invalid", price.isNull() | F.isnan(price) | (price < 0)),
        ("timestamp_invalid", parse_utc("timestamp").isNull()),
        ("asset_missing", name.isNull()),
        ("source_missing", F.col("source").isNull()),
    ]


def failed_rules(feed: str) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond in _rules(feed)]))


def with_outcome(rows: DataFrame, feed: str) -> DataFrame:
    """Add the names of the rules each row breaks and where it goes."""
    checked = rows.withColumn("failed_rules", failed_rules(feed))
    return checked.withColumn("outcome", F.when(F.size("failed_rules") == 0, ACCEPTED).otherwise(QUARANTINE))
