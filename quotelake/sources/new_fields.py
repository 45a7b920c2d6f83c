"""Fields of landing documents beyond the known shape, with their values as written.

Spark's JSON reader and its variant type both write numbers anew (`1.50` becomes
`1.5`), so documents that have unknown fields are split by Python's JSON
decoder, in Arrow batches. All other documents are told apart in the JVM and
never reach Python.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.sources.landing import HISTORY_FEED, HISTORY_METADATA, INTRADAY_METADATA, ITEM_FIELDS, TOP_FIELDS, items, object_keys

# Executors run this module's functions; ship them by value so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD = "struct<level: string, field: string, value: string>"


class _Number(str):
    """Text of a JSON number, exactly as written."""


def _reject(name: str):
    raise ValueError(f"not JSON: {name}")


def _compact(value) -> str:
    """A value as compact JSON, numbers as written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _compact(value)
    # JSON can escape half a surrogate pair, which no UTF-8 column can hold.
    return text.encode("utf-8", "replace").decode("utf-8")


def _unknown(level: str, found, known) -> list[dict]:
    if not isinstance(found, dict):
        return []
    return [{"level": level, "field": _text(k), "value": _text(found[k])} for k in sorted(found) if k not in known]


def split_fields(content: str | None, metadata: tuple[str, ...]) -> dict:
    """The unknown fields of a document (metadata and top level) and of each of its items."""
    try:
        doc = json.loads(content, parse_float=_Number, parse_int=_Number, parse_constant=_reject) if content else None
        data = doc.get("data") if isinstance(doc, dict) else None
        own = _unknown("metadata", doc.get("metadata"), metadata) + _unknown("top", doc, TOP_FIELDS) if isinstance(doc, dict) else []
        return {"document": own, "items": [_unknown("item", item, ITEM_FIELDS) for item in data] if isinstance(data, list) else []}
    except (ValueError, RecursionError):
        return {"document": [], "items": []}


def unknown_fields(content: Column, doc: Column, feed: str) -> Column:
    """struct<document, items>: unknown fields of the document and, by position, of its items.

    `doc` is the parsed document; the struct's arrays are empty when it has no unknown field.
    """
    metadata = HISTORY_METADATA if feed == HISTORY_FEED else INTRADAY_METADATA

    @F.pandas_udf(f"struct<document: array<{FIELD}>, items: array<array<{FIELD}>>>")
    def split(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_fields(c, metadata) for c in contents], columns=["document", "items"])

    def beyond(value: Column, known: tuple[str, ...]) -> Column:
        keys = F.coalesce(object_keys(value), F.array().cast("array<string>"))
        return F.size(F.array_except(keys, F.array(*map(F.lit, known)))) > 0

    some = beyond(doc, TOP_FIELDS) | beyond(F.try_variant_get(doc, "$.metadata", "variant"), metadata)
    some = some | F.coalesce(F.exists(items(doc), lambda item: beyond(item, ITEM_FIELDS)), F.lit(False))
    return split(F.when(some, content))


def field_value(level: str, field: str, fields: str = "new_fields") -> Column:
    """One field's value from a row's array of new fields, null where it has none."""
    here = F.filter(fields, lambda x: (x["level"] == level) & (x["field"] == field))
    return F.try_element_at(here, F.lit(1))["value"]


def field_columns(found: list[tuple[str, str]], fields: str = "new_fields") -> list[Column]:
    """A text column `<level>_<field>` for each (level, field), numbered where names
    would differ only in case, which table formats don't tell apart."""
    columns, taken = [], set()
    for level, field in found:
        name, n = f"{level}_{field}", 1
        while name.lower() in taken:
            n += 1
            name = f"{level}_{field}_{n}"
        taken.add(name.lower())
        columns.append(field_value(level, field, fields).alias(name))
    return columns
