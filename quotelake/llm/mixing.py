"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are grouped into blocks of equal size in characters.
Block k of a source with weight w may be placed from slot k / w on and must be
placed before slot (k + 1) / w; taking the block with the earliest deadline
keeps every source within one block of its target at every slot. Weights are
whole numbers of slots in a period, so one period's schedule, computed once,
holds for all periods, and every document finds its slot on its own.

More than GROUPS sources are scheduled in two steps by the same rule: first groups of sources,
each with the sum of its sources' weights, then the sources within their group. A source
is then within two blocks of its target.

Sums over parts of the sources tell in which range of slots a part begins, so every
text moves once, to the task that writes this range.

No document is dropped or repeated: once a source has run out, its slots stay
empty and the others keep their order. Null sources form one of their own. A text longer than
a block takes the place where it begins, and its source's next ones follow after as many blocks.
Columns named `slot` or `place` are replaced; any others may have any name.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import fresh_dir, shuffle_partitions

PERIOD = 1_000
GROUPS = 1_000
# Slots of a period for each source or group, at least: how finely weights can differ.
FINENESS = 20
BLOCK_CHARS = 100_000
# Parts, for each shuffle partition, that the whole input is cut into to settle the
# order within sources. The order does not depend on their number.
PARTS = 4


def slots_of(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Whole slots per period for each source, by largest remainder, one at least."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, int(x)) for s, x in exact.items()}
    by_remainder = sorted(exact, key=lambda s: (slots[s] - exact[s], s))
    for k in range(period - sum(slots.values())):
        slots[by_remainder[k % len(slots)]] += 1
    while sum(slots.values()) > period:
        slots[max(slots, key=lambda s: (slots[s] - exact[s] if slots[s] > 1 else -period, s))] -= 1
    return slots


def schedule(slots: dict[str, int], period: int = PERIOD) -> list[tuple[str, int, int]]:
    """(source, block of the period, slot) for one period, earliest deadline first."""
    waiting = sorted(((k * period // n, -(-(k + 1) * period // n), s, k) for s, n in slots.items() for k in range(n)), reverse=True)
    ready: list[tuple[int, str, int]] = []
    placed = []
    for slot in range(period):
        while waiting and waiting[-1][0] <= slot:
            _, deadline, source, k = waiting.pop()
            heappush(ready, (deadline, source, k))
        if ready:
            _, source, k = heappop(ready)
            placed.append((source, k, slot))
    return placed


def _timetable(weights: dict[str, float], period: int) -> tuple[int, dict[str, int], list[tuple[str, int, int]]]:
    """The period, each name's slots in it, and the schedule."""
    period = max(period, FINENESS * len(weights))
    slots = slots_of(weights, period)
    return period, slots, schedule(slots, period)


def _within_groups(sources: DataFrame, period: int) -> DataFrame:
    """One period's schedule of every group: (name, turn, at), with the source's share and the group's cycle."""

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        cycle, slots, places = _timetable(dict(zip(rows["name"], rows["weight"])), period)
        table = pd.DataFrame(places, columns=["name", "turn", "at"])
        return table.assign(share=table["name"].map(slots), cycle=cycle)

    return sources.groupBy("stream").applyInPandas(one, "name string, turn long, at long, share long, cycle long")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", text: str = "text", doc_id: str = "doc_id", period: int = PERIOD, block_chars: int = BLOCK_CHARS, groups: int = GROUPS, power: float = 0.7) -> DataFrame:
    """Add `slot` and `place`, the order within the slot; sorting by both gives the mixture.

    `weights` maps sources to target weights, with "" for null; sources that it does not name get its
    smallest one. By default a source's weight is its size to `power`, which favours small
    sources. `text` may also be a column that holds lengths. Each partition of the
    result holds one range of slots, in order; neighbours may overlap by a part.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "mixture")
    names = docs.columns
    own = dict(zip(names, (f"c{k}" for k in range(len(names)))))
    chars = F.length(own[text]) if dict(docs.dtypes)[text] == "string" else F.col(own[text])
    sized = docs.toDF(*own.values()).withColumns({
        "name": F.coalesce(F.col(own[source]).cast("string"), F.lit("")),
        "key": F.xxhash64(own[doc_id]),
        "chars": F.coalesce(chars, F.lit(0)).cast("long") + 1,
    })

    totals = sized.groupBy("name").agg(F.sum("chars").alias("total"))
    if weights:
        given = spark.createDataFrame(list(weights.items()), "name string, weight double")
        totals = totals.join(F.broadcast(given), "name", "left").withColumn("weight", F.coalesce("weight", F.lit(float(min(weights.values())))))
    else:
        totals = totals.withColumn("weight", F.pow("total", F.lit(power)))
    totals.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    number, everything = sources.agg(F.count("*"), F.sum("total")).first()
    grouped = number > groups
    sources = sources.withColumn("stream", F.pmod(F.xxhash64("name"), F.lit(groups)).cast("string") if grouped else F.col("name"))
    streams = {r.stream: r.weight for r in sources.groupBy("stream").agg(F.sum("weight").alias("weight")).collect()}
    if not streams:
        return docs.withColumns({"slot": F.lit(0).cast("long"), "place": F.lit(0).cast("long")})
    cycle, slots, places = _timetable(streams, period)
    outer = F.broadcast(spark.createDataFrame([(s, turn, at, slots[s]) for s, turn, at in places], "stream string, turn long, at long, share long"))
    shares = F.broadcast(spark.createDataFrame(list(slots.items()), "stream string, share long"))
    if grouped:
        _within_groups(sources, period).write.parquet(f"{folder}/groups")
        inner = spark.read.parquet(f"{folder}/groups")

    def timed(rows: DataFrame) -> DataFrame:
        """Add slot and place to rows that have a name, a stream and the characters before them."""
        rows = rows.withColumns({"block": F.floor(F.col("start") / block_chars), "place": F.col("start") % block_chars})
        if grouped:
            rows = rows.join(inner.select("name", "share", "cycle").distinct(), "name").withColumns({"turn": F.col("block") % F.col("share"), "round": F.floor(F.col("block") / F.col("share"))})
            rows = rows.drop("share", "cycle").join(inner, ["name", "turn"]).withColumn("block", F.col("round") * F.col("cycle") + F.col("at")).drop("turn", "at", "share", "cycle", "round")
        rows = rows.join(shares, "stream").withColumns({"turn": F.col("block") % F.col("share"), "round": F.floor(F.col("block") / F.col("share"))}).drop("share")
        return rows.join(outer, ["stream", "turn"]).withColumn("slot", F.col("round") * cycle + F.col("at")).drop("turn", "at", "share", "round", "block")

    # Parts are ranges of the key and follow each other: first the characters before each part, then before each document.
    tasks = shuffle_partitions(spark)
    parts = F.ceil(F.col("total") / (everything / (PARTS * tasks) + 1))
    cut = sized.join(sources.select("name", "stream", parts.alias("parts")), "name").withColumn("part", F.shiftright((F.shiftright("key", 32) + 2**31) * F.col("parts"), 32))
    sums = cut.groupBy("stream", "name", "part").agg(F.sum("chars").alias("inside"))
    before = F.sum("inside").over(Window.partitionBy("name").orderBy("part")) - F.col("inside")
    timed(sums.select("stream", "name", "part", before.alias("start"))).write.parquet(f"{folder}/parts")
    begins = spark.read.parquet(f"{folder}/parts").select("name", "part", F.col("start").alias("before"), F.col("slot").alias("first"))
    last = begins.agg(F.max("first")).first()[0]
    placed = cut.join(begins, ["name", "part"]).withColumn("task", F.floor(F.col("first") * (PARTS * tasks) / (last + 1)))
    within = Window.partitionBy("task", "name", "part").orderBy("key", own[doc_id], "chars").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.repartition(tasks, "task").withColumn("start", F.col("before") + F.sum("chars").over(within) - F.col("chars"))
    kept = [F.col(own[n]).alias(n) for n in names if n.lower() not in ("slot", "place")]
    return timed(running).sortWithinPartitions("slot", "place").select(*kept, "slot", "place")


def in_order(mixed: DataFrame, parts: int) -> DataFrame:
    """The mixture's rows in order of slot and place over `parts` partitions."""
    last = mixed.agg(F.max("slot")).first()[0] or 0
    part = F.floor(F.col("slot") * parts / (last + 1)).cast("int")
    return mixed.repartitionById(parts, part).sortWithinPartitions("slot", "place")
