"""Connected components of a link table, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import fresh_dir


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node to the node's smallest neighbour (or itself).

    With `larger_only` just the neighbours above the node move, otherwise the
    node and the neighbours below it do. Both keep the components as they are.
    """
    if larger_only:
        sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = sides.join(lowest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
    itself = lowest.where("a <> low").select("a", F.col("low").alias("b"))
    return moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(itself).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every node of `links`; the component is its smallest node.

    Each round is written to the shared folder, so a lost executor repeats no
    earlier round. The number of rounds grows with the logarithm of the
    longest chain. Links with a null end or from a node to itself are left out.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    current = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    before = None
    for step in range(1_000):
        if step:
            current = _to_smallest(_to_smallest(current, larger_only=True), larger_only=False)
        path = f"{folder}/{step}"
        current.write.parquet(path)
        current = spark.read.schema("a long, b long").parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
