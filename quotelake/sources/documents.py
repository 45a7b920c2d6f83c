"""Writing landing documents: one indented JSON document per file.

Landing files have fixed names (`cripto/<asset>_daily_<day>.json`), and a
rerun must replace a document rather than add a second one. Spark's JSON
writer picks its own part-file names, so the documents are rendered in the
JVM with `to_json(..., pretty)` and written from the executors by a
`mapInArrow` step through pyarrow's file systems (local, HDFS or object
stores): each task writes its own rows, one document at a time and straight from
Spark's batch, and reports what it wrote. No document passes through Spark's driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import filesystem, publish

# Executors run this module's functions; ship them by value so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[publish.__module__])

WRITTEN_SCHEMA = "path string, bytes long, error string"
_WRITTEN = pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("error", pa.string())])
# How often a document is tried before its error is reported.
ATTEMPTS = 3
JSON_OPTIONS = {"pretty": "true", "ignoreNullFields": "false"}


def render(document: Column) -> Column:
    """A struct as indented JSON text, NULL fields kept."""
    return F.to_json(document, JSON_OPTIONS)


def _writer(root: str):
    def attempt(store, path: str, data: pa.Buffer) -> str | None:
        for _ in range(ATTEMPTS):
            try:
                publish(store, path, data)
                return None
            except (OSError, ValueError) as problem:
                error = str(problem) or type(problem).__name__
        return error

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystem(root)
        for batch in batches:
            found = []
            for name, text in zip(batch["path"], batch["text"]):
                path, data = name.as_py(), text.as_buffer()
                error = attempt(store, f"{base.rstrip('/')}/{path}", data)
                found.append({"path": path, "bytes": None if error else data.size, "error": error})
            yield pa.RecordBatch.from_pylist(found, _WRITTEN)

    return write


def write_documents(documents: DataFrame, root: str, path: str = "path", document: str = "document") -> DataFrame:
    """Write each row's document to `<root>/<path>`, replacing any older one.

    `documents` holds a relative path column and a struct column. Returns one row
    (path, bytes, error) per document; the write happens when that is evaluated. A
    document that cannot be written gives its error there and stops no other.
    """
    texts = documents.select(F.col(path).alias("path"), render(F.col(document)).alias("text"))
    return texts.mapInArrow(_writer(root), WRITTEN_SCHEMA)
