"""A Parquet table that grows load by load while its readers see it whole.

The rows lie in folders that never change once written. A small version file
lists the folders that make up the table. Appending, merging small files or
replacing the whole table first writes new folders and then one new version file,
so readers switch from the old state to the new one in a single step. A run that
dies halfway leaves folders that no version names, and the table as it was.

One writer at a time may change a table; any number may read it. Folders that no
version needs any more are left to `unused_folders`, as only the table's owner knows
how long its readers run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import children, file_sizes, make_dirs, qualify, read_text, write_text
from quotelake.sources.sinks import write_parquet

# Files below half this size are merged, and merged files stay below it.
TARGET_BYTES = 128 << 20


def merged_files(size: int, target_bytes: int) -> int:
    """How many files to merge `size` bytes into.

    A task sorts the rows of a whole file, which take many times its size in memory.
    So files stay below the target, but above half of it once they outgrow it together:
    those are left alone from then on.
    """
    return max(1, min(2, -(-2 * size // target_bytes)), 7 * size // (4 * target_bytes))


class LiveTable:
    """`keys` cluster the rows of every folder; `view` names a catalog view that follows the table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = ("asset_name", "ts"), view: str | None = None):
        self.spark, self.schema, self.keys, self.view = spark, schema, tuple(keys), view
        self.path = qualify(spark, path).rstrip("/")
        make_dirs(f"{self.path}/versions")

    def _versions(self) -> list[int]:
        return sorted(int(name[:-5]) for name in children(f"{self.path}/versions") if name[:-5].isdigit() and name.endswith(".json"))

    def state(self) -> dict:
        """The newest version: its folders (`parts`, oldest first) and the last load in it."""
        found = self._versions()
        return json.loads(read_text(f"{self.path}/versions/{found[-1]}.json")) if found else {"last": None, "parts": []}

    def _switch(self, parts: list[dict], last: int | None) -> None:
        number = (self._versions() or [0])[-1] + 1
        write_text(f"{self.path}/versions/{number}.json", json.dumps({"last": last, "parts": parts}))
        if self.view and parts:
            # Each file is read by the table's schema, also those older than its newest column.
            columns = ", ".join(f"`{f.name}`" for f in self.schema)
            rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{self.path}/{p['folder']}`" for p in parts)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {rows}")

    def _write(self, rows: DataFrame, files: int | None = None) -> dict:
        ranged = rows.repartitionByRange(files, *self.keys) if files else rows.repartitionByRange(*self.keys)
        folder = f"data/{uuid.uuid4().hex}"
        write_parquet(ranged.sortWithinPartitions(*self.keys), f"{self.path}/{folder}")
        sizes = file_sizes(f"{self.path}/{folder}", ".parquet")
        return {"folder": folder, "bytes": sum(sizes), "files": len(sizes)}

    def _read(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{p['folder']}" for p in parts))

    def read(self) -> DataFrame:
        """The table as it is now; later changes don't touch the result."""
        return self._read(self.state()["parts"])

    def append(self, rows: DataFrame, load: int) -> None:
        """Add one load. Loads have ascending numbers, so one that is delivered again adds nothing."""
        now = self.state()
        if now["last"] is None or load > now["last"]:
            self._switch([*now["parts"], self._write(rows)], load)

    def replace(self, rows: DataFrame, target_bytes: int = TARGET_BYTES) -> None:
        """Put `rows` in the place of the whole table, in few files. Readers keep the old one until then."""
        written = self._write(rows)
        self._switch([written], self.state()["last"])
        self.merge(target_bytes, every=True)

    def merge(self, target_bytes: int = TARGET_BYTES, every: bool = False) -> None:
        """Merge folders of small files, rows unchanged; folders of full-sized files stay as they are.

        After each load the newest folders are merged once they outweigh the one before them,
        so a row is rewritten a few times only, however many loads arrive. `every` merges all
        small ones at once.
        """
        now = self.state()
        small = [p for p in now["parts"] if p["bytes"] < target_bytes * p["files"] / 2]
        taken: list[dict] = []
        for part in reversed(small):
            if taken and not every and part["bytes"] > 2 * sum(p["bytes"] for p in taken):
                break
            taken.append(part)
        files = merged_files(sum(p["bytes"] for p in taken), target_bytes)
        if sum(p["files"] for p in taken) > files:
            merged = self._write(self._read(taken), files)
            self._switch([*(p for p in now["parts"] if p not in taken), merged], now["last"])

    def loads(self, after: int, upto: int, column: str = "batch_id") -> DataFrame:
        """Change feed: the rows of the loads after < column <= upto."""
        return self.read().where((F.col(column) > after) & (F.col(column) <= upto))

    def unused_folders(self, versions: int = 1) -> list[str]:
        """Folders that none of the newest `versions` versions names."""
        named = {p["folder"] for n in self._versions()[-versions:] for p in json.loads(read_text(f"{self.path}/versions/{n}.json"))["parts"]}
        return [f"{self.path}/data/{name}" for name in children(f"{self.path}/data") if f"data/{name}" not in named]
