"""JSON text helpers.

Records are kept as *canonical JSON text*: compact separators, object keys
sorted at every level, strings unescaped (UTF-8) and numbers exactly as the
source wrote them.  Spark's variant type prints doubles in Java notation
(``1.9E-7``), so the canonical text is produced by small Arrow-batched
UDFs around Python's ``json`` module.  Typed extraction from the
canonical text stays in the JVM (``try_parse_json`` / ``try_variant_get``).

A text that gives many values (a page's records, a record's leaves) takes far
more memory as Python objects than as text, so these results leave a worker
in small parts, whatever the size of the batch that it got.
"""

from __future__ import annotations

import json as _json
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType


# Ship these helpers to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str):
    raise ValueError(f"not valid JSON: {name}")


class WrittenNumber(float):
    """A number whose source text differs from the way Python writes it, with that text."""


def _number(text: str) -> float:
    value = float(text)
    if repr(value) == text:
        return value
    written = WrittenNumber(value)
    written.text = text
    return written


def loads(text):
    """Parse strict JSON text; NaN and Infinity are rejected."""
    return _json.loads(text, parse_constant=_reject_constant, parse_float=_number)


def _has_written(value) -> bool:
    if isinstance(value, dict):
        return any(map(_has_written, value.values()))
    if isinstance(value, list):
        return any(map(_has_written, value))
    return type(value) is WrittenNumber


def _write(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_write(key)}:{_write(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    if type(value) is WrittenNumber:
        return value.text
    return _json.dumps(value, ensure_ascii=False, allow_nan=False)


def dumps(value) -> str:
    """Canonical JSON text of a parsed value; half of a surrogate pair, which UTF-8 cannot hold, stays an escape."""
    if _has_written(value):
        text = _write(value)
    else:
        text = _json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return text if text.isascii() else _HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical_text(text):
    """Canonical form of JSON ``text``; None when it is null or not valid JSON."""
    if text is None:
        return None
    try:
        return dumps(loads(text))
    except (ValueError, TypeError, RecursionError):
        return None


def records_of(value, mode: str, results_key: str):
    """Records of one parsed page body under a paging mode."""
    if isinstance(value, list):
        return value
    if mode == "none":
        if isinstance(value, dict):
            if results_key in value:
                inner = value[results_key]
                return inner if isinstance(inner, list) else [inner]
            return [value]
        return [value]
    if isinstance(value, dict):
        keys = (results_key, "data") if mode == "link" else (results_key,)
        for key in keys:
            inner = value.get(key)
            if isinstance(inner, list):
                return inner
    return []


#: Characters of source text whose results are held as Python objects at a time.
PART_TEXT = 500_000


def in_parts(rows: Iterator[tuple[pa.Array, ...]], function: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """Apply ``function`` to each row of the given arrays; results come in arrays of ``PART_TEXT`` source text each."""
    for arrays in rows:
        found, size = [], 0
        for row in zip(*arrays):
            text, *others = (value.as_py() for value in row)
            found.append(function(text, *others))
            size += len(text or "") + 1
            if size >= PART_TEXT:
                yield pa.array(found, kind)
                found, size = [], 0
        if found:
            yield pa.array(found, kind)


TEXTS = pa.list_(pa.string())


def page_records_py(body, mode, results_key):
    """List of canonical record texts of a page body, or None if it is not JSON."""
    if body is None:
        return None
    try:
        value = loads(body)
    except (ValueError, TypeError, RecursionError):
        return None
    try:
        return [dumps(r) for r in records_of(value, mode, results_key or "results")]
    except (ValueError, TypeError):
        return None


@arrow_udf(ArrayType(StringType()))
def _page_records(pages: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    return in_parts(pages, page_records_py, TEXTS)


def page_records(body: Column, mode: Column, results_key: Column) -> Column:
    """Canonical record texts of each page body (null when the body is not JSON)."""
    return _page_records(body, mode, results_key)


@pandas_udf(StringType())
def _canonical(text: pd.Series) -> pd.Series:
    return pd.Series([canonical_text(t) for t in text], dtype=object)


def canonical_json(text: Column) -> Column:
    """Canonical JSON text of a JSON text column; null when null or invalid."""
    return _canonical(text)


def member_text_py(text, key):
    """Canonical text of ``key`` in JSON object ``text``; None if absent, null or no object."""
    if text is None:
        return None
    try:
        value = loads(text)
    except (ValueError, TypeError, RecursionError):
        return None
    if not isinstance(value, dict) or value.get(key) is None:
        return None
    return dumps(value[key])


@pandas_udf(StringType())
def _member(text: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series([member_text_py(t, k) for t, k in zip(text, key)], dtype=object)


def json_member(text: Column, key: str) -> Column:
    """Canonical JSON text of one member of a JSON object column.

    A missing member, a JSON null, a non-object or invalid text give null,
    never the text ``null``.
    """
    return _member(text, F.lit(key))


FLAT_FIELD = StructType(
    [
        StructField("column_name", StringType()),
        StructField("kind", StringType()),
        StructField("value", StringType()),
    ]
)


def leaf_kind(value) -> str:
    """``list`` for an array of plain values or a mixed one, ``text`` for one kept as JSON text, else ``scalar``."""
    if not isinstance(value, list):
        return "scalar"
    return "text" if all(isinstance(member, dict) for member in value) else "list"


def flatten_py(text, separator="_"):
    """Flatten a JSON object into (column_name, kind, value) leaves.

    A leaf is named by the keys that lead to it; an empty object has none.
    Arrays of objects and empty arrays become JSON text, other arrays stay
    arrays.  ``value`` is the canonical JSON of the leaf.
    """
    if canonical_text(text) is None:
        return None
    open_values, leaves = [((), loads(text))], []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            open_values += [((*path, key), value[key]) for key in reversed(value)]
            continue
        kind = leaf_kind(value)
        written = dumps(value)
        leaves.append((separator.join(path) or "value", kind, dumps(written) if kind == "text" and path else written))
    return leaves


LEAVES = pa.list_(pa.struct([(name, pa.string()) for name in FLAT_FIELD.fieldNames()]))


@arrow_udf(ArrayType(FLAT_FIELD))
def _flatten(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_parts(((text,) for text in texts), flatten_py, LEAVES)


def flatten_leaves(text: Column) -> Column:
    """Array of flattened (column_name, kind, value) leaves of a JSON object column."""
    return _flatten(text)


LIST_ROW = StructType(
    [
        StructField("list_name", StringType()),
        StructField("element", IntegerType()),
        StructField("field", StringType()),
        StructField("value", StringType()),
    ]
)


def _fields(value: dict, prefix: str = ""):
    """Names and values below an object; nested objects give ``parent.child`` names, lists stay whole."""
    for name, inner in value.items():
        if isinstance(inner, dict):
            yield from _fields(inner, f"{prefix}{name}.")
        else:
            yield f"{prefix}{name}", inner


def unnest_lists_py(text):
    """(list_name, element, field, value) rows of the list fields of a JSON object, values as canonical JSON.

    An empty list, and an element that is an object without fields, give one row
    with nulls in the places of what is missing.
    """
    if canonical_text(text) is None:
        return None
    record = loads(text)
    rows = []
    for name, items in record.items() if isinstance(record, dict) else ():
        if not isinstance(items, list):
            continue
        if not items:
            rows.append((name, None, None, None))
        for place, item in enumerate(items):
            if isinstance(item, dict):
                found = [(name, place, field, dumps(value)) for field, value in _fields(item)]
                rows += found or [(name, place, None, None)]
            else:
                rows.append((name, place, None, dumps(item)))
    return rows


LIST_ROWS = pa.list_(
    pa.struct([("list_name", pa.string()), ("element", pa.int32()), ("field", pa.string()), ("value", pa.string())])
)


@arrow_udf(ArrayType(LIST_ROW))
def _unnest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_parts(((text,) for text in texts), unnest_lists_py, LIST_ROWS)


def unnest_lists(text: Column) -> Column:
    """Array of the rows that the list fields of a JSON object column unnest to (see :func:`unnest_lists_py`)."""
    return _unnest(text)


END_MARK = "end of text"


def strict_variant(text: Column) -> Column:
    """Parse a JSON text into a variant; null when invalid or followed by other text.

    The JVM parser ignores what follows the first value (``[1] x``), so the
    text is parsed as the first of two array elements: the second is found
    only where the text is exactly one value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    return F.when(vget(pair, "$[1]", "string") == END_MARK, vget(pair, "$[0]", "variant"))


def variant(text: Column) -> Column:
    """Parse JSON text into a variant in the JVM; null when invalid."""
    return F.try_parse_json(text)


def vget(v: Column, path: str, type_name: str) -> Column:
    """Typed value at a JSON path of a variant; null when missing or not castable."""
    return F.try_variant_get(v, path, type_name)


def vkind(v: Column) -> Column:
    """Upper-case type name of a variant value ('OBJECT<...>', 'ARRAY<...>', 'STRING', ...)."""
    return F.schema_of_variant(v)


def descend_py(text, path):
    """Records after descending a dotted ``path`` into a JSON record.

    At each step an object holding the key is replaced by its value;
    anything else stays as it is.  An array result yields each element
    (one level); otherwise the single result.  Canonical JSON texts.
    """
    if text is None:
        return None
    try:
        value = loads(text)
    except (ValueError, TypeError, RecursionError):
        return None
    for step in [s for s in (path or "").split(".") if s]:
        if isinstance(value, dict) and step in value:
            value = value[step]
    items = value if isinstance(value, list) else [value]
    return [dumps(v) for v in items]


@arrow_udf(ArrayType(StringType()))
def _descend(rows: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    return in_parts(rows, descend_py, TEXTS)


def descend_records(text: Column, path: str) -> Column:
    """Array of canonical record texts after descending ``path`` (see :func:`descend_py`)."""
    return _descend(text, F.lit(path))
