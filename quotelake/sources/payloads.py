"""Parsing of intraday provider responses.

A response body is JSON `{"prices": [[epoch_ms, price], ...]}`. Its entries
must be kept as text exactly as the provider wrote them: an epoch written
`1704107403290.0` is still a usable epoch, and Spark's JSON reader would
re-render it as `1.70410740329E12`, while its variant type would drop the
`.0`. The parser below is an Arrow UDF around Python's JSON decoder with
number hooks that return the original text. It hands entries back after every
`BLOCK_CHARS` of text, so its memory does not grow with the number of responses.
It only splits each body into entries; validation, time filtering, counting and
packing stay in Spark expressions.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run this module's functions; ship them by value so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY = T.StructType(
    [
        T.StructField("n_values", T.IntegerType()),
        T.StructField("epoch_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
    ]
)
PARSED = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("entries", T.ArrayType(ENTRY)),
    ]
)
_ENTRY = pa.struct([("n_values", pa.int32()), ("epoch_text", pa.string()), ("price_text", pa.string())])
_PARSED = pa.struct([("valid", pa.bool_()), ("entries", pa.list_(_ENTRY))])

# Text parsed before its entries are handed back: bounds the working memory of a task.
BLOCK_CHARS = 1 << 18


class _Number(str):
    """Text of a JSON number, exactly as written."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _decode(text: str):
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        # JSON can escape half a surrogate pair, which no UTF-8 column can hold.
        return value.encode("utf-8", "replace").decode("utf-8")
    return json.dumps(value, separators=(",", ":"))


def _entry(element) -> dict:
    if not isinstance(element, list):
        return {"n_values": None, "epoch_text": None, "price_text": None}
    return {
        "n_values": len(element),
        "epoch_text": _as_text(element[0]) if len(element) > 0 else None,
        "price_text": _as_text(element[1]) if len(element) > 1 else None,
    }


def split_body(body: str | None) -> dict:
    """Whether the body is JSON, and its price entries (None when absent)."""
    if body is None:
        return {"valid": False, "entries": None}
    try:
        doc = _decode(body)
    except (ValueError, RecursionError):
        return {"valid": False, "entries": None}
    prices = doc.get("prices") if isinstance(doc, dict) else None
    if not isinstance(prices, list):
        return {"valid": True, "entries": None}
    return {"valid": True, "entries": [_entry(e) for e in prices]}


def split_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """`split_body` of every row, in arrays of about `BLOCK_CHARS` of text each."""
    for bodies in batches:
        rows, chars = [], 0
        for body in bodies:
            text = body.as_py()
            rows.append(split_body(text))
            chars += len(text or "") + 1
            if chars >= BLOCK_CHARS:
                yield pa.array(rows, _PARSED)
                rows, chars = [], 0
        if rows:
            yield pa.array(rows, _PARSED)


@F.arrow_udf(PARSED)
def _split_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    yield from split_blocks(batches)


def parse_body(body: Column | str) -> Column:
    """struct<valid, entries array<struct<n_values, epoch_text, price_text>>>.

    Marked as nondeterministic, as Spark would otherwise parse every body once more for
    each filter on the result, and do so before the rows are spread over the cores.
    """
    return _split_bodies.asNondeterministic()(F.col(body) if isinstance(body, str) else body)
