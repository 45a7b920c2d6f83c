"""Parquet table writes with statistics that allow file skipping.

Spark writes timestamps as INT96 by default, which carries no min/max
statistics, so a table clustered by time could not skip files on a time
filter. Every table the library writes goes through `write_parquet`, which
stores timestamps as TIMESTAMP_MICROS for the duration of the write.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


@contextmanager
def micros_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps as TIMESTAMP_MICROS, then restore the setting."""
    previous = spark.conf.get(TIMESTAMP_TYPE_CONF, None)
    spark.conf.set(TIMESTAMP_TYPE_CONF, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(TIMESTAMP_TYPE_CONF)
        else:
            spark.conf.set(TIMESTAMP_TYPE_CONF, previous)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions: bool = False,
) -> None:
    """Write a Parquet table.

    By default the target must not exist (a new table). With
    `replace_partitions=True` only the partitions present in `df` are
    replaced, which makes re-running the same batch idempotent.
    """
    writer = df.write
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with micros_timestamps(df.sparkSession):
        writer.parquet(path)
