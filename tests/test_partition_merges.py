"""Results that must not depend on how rows are spread over partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.functions.numeric import pearson


def test_constant_series_has_no_correlation_over_several_partitions(spark):
    rows = spark.range(700).select((F.col("id") * 0.37).alias("price"), F.lit(0.1).alias("volume")).repartition(7)
    assert rows.agg(pearson("volume", "price")).first()[0] is None
    assert rows.agg(pearson(F.col("price") * 2, "price")).first()[0] > 0.999
