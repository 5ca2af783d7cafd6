"""Reshaping landed JSON payloads into typed readings, and JSON of unknown shape into its
leaves."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tessera
from tessera.functions.common import col_of

# Tasks carry the code of this package, so executors need not have it installed.
cloudpickle.register_pickle_by_value(tessera)

LEAVES = "path string, kind string, text string, number double"
#: Leaves handed on together, at most (or those of one line).
BATCH = 20_000


def typed_object(obj: Column, fields: Mapping[str, str]) -> Column:
    """A struct of typed fields from a struct of VARIANT ones; NULL when that is.  Each field
    is cast on its own, so a numeric text reads as its number and a field that cannot be
    cast is NULL without losing its siblings."""
    return F.when(obj.isNotNull(), F.struct(*[
        F.try_variant_get(obj[name], "$", dtype).alias(name) for name, dtype in fields.items()]))


def stamp(df: DataFrame, at=None, **tags) -> DataFrame:
    """Add the ingestion time as text (``time``, ``HH:mm:ss``) and constant tags to every
    record.  A time without a zone is written as it stands, also where the session's clocks
    skip it."""
    t = col_of(at) if at is not None else F.current_timestamp()
    return df.withColumns({"time": F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t)), **{k: F.lit(v) for k, v in tags.items()}})


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON number")


def json_leaves(line: str) -> Iterator[tuple[str | None, str, str | None, float | None]]:
    """``path, kind, text, number`` of each leaf of one line (see ``flatten_json``)."""
    try:
        value = json.loads(line, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        value = None
    if not isinstance(value, dict):
        yield None, "corrupt", line, None
        return
    waiting = [("", value)]
    while waiting:
        path, x = waiting.pop()
        if x and isinstance(x, dict):
            waiting += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", inner) for name, inner in x.items()]
        elif x and isinstance(x, list):
            waiting += [(f"{path}/{i}", inner) for i, inner in enumerate(x)]
        elif isinstance(x, bool):
            yield path, "boolean", str(x).lower(), None
        elif isinstance(x, float):
            yield path, "number", None, x
        elif isinstance(x, str):
            yield path, "string", x, None
        else:
            yield path, "null" if x is None else "object" if isinstance(x, dict) else "array", None, None


def flatten_json(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row for each leaf of each JSON line, without a schema, beside the other columns.

    Leaves are strings, numbers, booleans, nulls and empty objects and arrays, at any depth
    that the parser can follow (some thousand levels).  ``path`` is the leaf's JSON Pointer.
    ``text`` holds strings and booleans, ``number`` numbers.  Of a repeated name the last
    value counts.  A line that is not exactly one JSON object gives one row of kind
    ``corrupt`` with the line as ``text``; a NULL line gives one with a NULL text.  Half
    characters that an escape leaves alone become ``?``.
    """
    others = [f for f in lines.schema.fields if f.name != column]

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["path", "kind", "text", "number"], [pa.string(), pa.string(), pa.string(), pa.float64()]

        def text(x: str | None) -> str | None:
            return x if x is None or x.isascii() else x.encode("utf-8", "replace").decode()

        def out(batch: pa.RecordBatch, rows: list[int], found: list[tuple]) -> pa.RecordBatch:
            leaves = [pa.array(c, t) for c, t in zip(zip(*found), types)]
            kept = [batch.column(f.name).take(pa.array(rows)) for f in others]
            return pa.RecordBatch.from_arrays(kept + leaves, [f.name for f in others] + names)

        for batch in batches:
            rows, found = [], []
            for row, line in enumerate(batch.column(column).to_pylist()):
                for path, kind, value, number in json_leaves(line) if line is not None else [(None, "corrupt", None, None)]:
                    rows.append(row)
                    found.append((text(path), kind, text(value), number))
                if len(rows) >= BATCH:
                    yield out(batch, rows, found)
                    rows, found = [], []
            if rows:
                yield out(batch, rows, found)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return lines.mapInArrow(flat, f"{kept}, {LEAVES}" if kept else LEAVES)
