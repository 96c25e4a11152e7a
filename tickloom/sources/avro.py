"""Registry-framed Avro values, decoded inside Spark tasks.

A value written through a schema registry is framed as::

    byte 0      magic, always 0
    bytes 1-4   schema id, big-endian
    bytes 5-    one Avro binary datum of that schema

Spark's own ``from_avro`` lives in an optional connector that takes one fixed
reader schema.  Feed topics carry several writer schemas (and versions of
them), chosen per record by id, so decoding is done here with
``mapInArrow``: each task receives Arrow batches of the value column, parses
the wire format, and hands back the raw field values.  Conversions of those
values (unscaled decimals, epoch days, microseconds) are Spark expressions
applied afterwards (see ``tickloom.functions``).

The registry is metadata, not data: it is collected once (with a size
check) and shipped to the tasks inside the function closure.
"""

from __future__ import annotations

import json
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources import avro_batch

# Fields of the captured tables that decoding extracts by name, with the
# Arrow type each is returned as.  Decimal fields stay raw bytes here.
DECODED_FIELDS: list[tuple[str, pa.DataType, str]] = [
    ("id", pa.string(), "string"),
    ("market", pa.string(), "string"),
    ("ticker", pa.string(), "string"),
    ("trade_date", pa.int32(), "int"),
    ("price", pa.binary(), "binary"),
    ("volume", pa.binary(), "binary"),
    ("company_name", pa.string(), "string"),
    ("ver", pa.int32(), "int"),
    ("created", pa.int64(), "bigint"),
    ("lastupd", pa.int64(), "bigint"),
]

# Functions of this module run inside Python workers: pickle them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
TOMBSTONE = "tombstone"
BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

#: Every task holds the schemas in memory.
MAX_REGISTRY_BYTES = 16 << 20


class _Truncated(Exception):
    pass


def load_registry(schemas: DataFrame, max_bytes: int = MAX_REGISTRY_BYTES) -> dict[int, str]:
    """Schema id -> Avro schema JSON, from a registry table
    ``(schema_id int, schema string, ...)``.

    Raises if the schemas take more than ``max_bytes`` rather than sending an
    unbounded table to the driver and every task.
    """
    known = schemas.where(F.col("schema_id").isNotNull()).select("schema_id", "schema")
    size = known.agg(F.sum(F.octet_length("schema") + 8).alias("size")).first()["size"] or 0
    if size > max_bytes:
        raise ValueError(f"the schemas of the registry take {size} bytes, more than {max_bytes}")
    return {int(r["schema_id"]): r["schema"] for r in known.collect()}


# ---------------------------------------------------------------------------
# Binary datum reader.  A schema compiles into a reader function
# ``read(buf, pos) -> (value, pos)``.


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    """Zig-zag varint.  Reading past the end raises IndexError, which the
    caller treats as a truncated body."""
    b = buf[pos]
    if b < 0x80:
        # Most values (lengths, small ints) fit in one byte.
        return (b >> 1) ^ -(b & 1), pos + 1
    acc = b & 0x7F
    shift = 7
    pos += 1
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _read_long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise _Truncated
    return buf[pos:end], end


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    raw, pos = _read_bytes(buf, pos)
    return raw.decode("utf-8"), pos


def _read_fixed_size(size: int, fmt: str | None = None):
    def read(buf: bytes, pos: int):
        end = pos + size
        if end > len(buf):
            raise _Truncated
        chunk = buf[pos:end]
        return (struct.unpack(fmt, chunk)[0] if fmt else chunk), end

    return read


def _read_null(buf: bytes, pos: int):
    return None, pos


def _read_boolean(buf: bytes, pos: int):
    return buf[pos] != 0, pos + 1


_PRIMITIVES = {
    "null": _read_null,
    "boolean": _read_boolean,
    "int": _read_long,
    "long": _read_long,
    "float": _read_fixed_size(4, "<f"),
    "double": _read_fixed_size(8, "<d"),
    "bytes": _read_bytes,
    "string": _read_string,
}


def _compile(schema, names: dict) -> object:
    """Reader for an Avro schema (parsed JSON)."""
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return _PRIMITIVES[schema]
        if schema in names:
            return lambda buf, pos: names[schema](buf, pos)
        raise ValueError(f"unknown Avro type {schema!r}")
    if isinstance(schema, list):
        branches = [_compile(s, names) for s in schema]

        def read_union(buf, pos):
            i, pos = _read_long(buf, pos)
            if i < 0 or i >= len(branches):
                raise ValueError("union branch out of range")
            return branches[i](buf, pos)

        return read_union
    t = schema["type"]
    if t == "record":
        readers = [_compile(f["type"], names) for f in schema["fields"]]

        def read_record(buf, pos):
            out = []
            for rd in readers:
                v, pos = rd(buf, pos)
                out.append(v)
            return out, pos

        names[schema["name"]] = read_record
        if "namespace" in schema:
            names[schema["namespace"] + "." + schema["name"]] = read_record
        return read_record
    if t == "enum":
        symbols = schema["symbols"]

        def read_enum(buf, pos):
            i, pos = _read_long(buf, pos)
            return symbols[i], pos

        return read_enum
    if t == "fixed":
        return _read_fixed_size(int(schema["size"]))
    if t in ("array", "map"):
        item = _compile(schema["items" if t == "array" else "values"], names)

        def read_blocks(buf, pos):
            out = []
            while True:
                n, pos = _read_long(buf, pos)
                if n == 0:
                    return (out if t == "array" else dict(out)), pos
                if n < 0:
                    n = -n
                    _, pos = _read_long(buf, pos)
                for _ in range(n):
                    if t == "map":
                        k, pos = _read_string(buf, pos)
                        v, pos = item(buf, pos)
                        out.append((k, v))
                    else:
                        v, pos = item(buf, pos)
                        out.append(v)

        return read_blocks
    return _compile(t, names)


# Avro primitive types whose values each output column accepts.
_ACCEPTS = {"string": {"string"}, "int": {"int"}, "bigint": {"int", "long"}, "binary": {"bytes"}}


def _base_types(t) -> set[str]:
    """Primitive types a field can hold (through unions and logical types)."""
    if isinstance(t, str):
        return {t}
    if isinstance(t, list):
        out = set()
        for b in t:
            out |= _base_types(b)
        return out
    if isinstance(t, dict) and t.get("type") in _PRIMITIVES:
        return {t["type"]}
    return {"complex"}


def _projection(schema: dict) -> list[tuple[int, int]]:
    """(output column, record field) pairs for the fields extracted by name
    whose Avro type fits the output column."""
    names = {n: i for i, (n, _, _) in enumerate(DECODED_FIELDS)}
    proj = []
    for fi, f in enumerate(schema.get("fields", [])):
        oi = names.get(f["name"])
        if oi is None:
            continue
        kinds = _base_types(f["type"]) - {"null"}
        if kinds and kinds <= _ACCEPTS[DECODED_FIELDS[oi][2]]:
            proj.append((oi, fi))
    return proj


def compile_registry(registry: dict[int, str]) -> dict[int, tuple]:
    """Schema id -> (record reader, projection).  Schemas that are not
    records, or that this reader cannot use, behave as unknown ids."""
    compiled = {}
    for sid, text in registry.items():
        try:
            schema = json.loads(text)
            if not isinstance(schema, dict) or schema.get("type") != "record":
                continue
            compiled[sid] = (_compile(schema, {}), _projection(schema))
        except (ValueError, KeyError, TypeError):
            continue
    return compiled


def decode_value(value: bytes | None, compiled: dict[int, tuple]) -> tuple[str, int | None, list | None]:
    """(status, schema id, decoded output fields in ``DECODED_FIELDS`` order)
    for one framed value."""
    if value is None:
        return TOMBSTONE, None, None
    if len(value) < 5 or value[0] != 0:
        return BAD_FRAME, None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    entry = compiled.get(sid)
    if entry is None:
        return UNKNOWN_SCHEMA, sid, None
    reader, proj = entry
    try:
        fields, end = reader(value, 5)
    except (_Truncated, ValueError, IndexError, UnicodeDecodeError, struct.error):
        return BAD_BODY, sid, None
    if end != len(value):
        return BAD_BODY, sid, None
    out = [None] * len(DECODED_FIELDS)
    for oi, fi in proj:
        out[oi] = fields[fi]
    return OK, sid, out


def _decoder(registry: dict[int, str], value_col: str, want_col: str | None):
    names = [n for n, _, _ in DECODED_FIELDS]
    arrow_types = [t for _, t, _ in DECODED_FIELDS]
    empty = [None] * len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compile_registry(registry)
        plans = {sid: avro_batch.plan(json.loads(registry[sid])) for sid in compiled}
        for batch in batches:
            values = batch.column(value_col)
            wants = batch.column(want_col).fill_null(False).to_numpy(zero_copy_only=False) if want_col else np.ones(len(values), dtype=bool)
            data, start, end, framed_as = avro_batch.frames(values)
            left = np.ones(len(values), dtype=bool)
            # Records of each schema are read together; what is left is read
            # one by one.  The parts are then put back in order.
            order, statuses, ids, parts = [], [], [], [[] for _ in names]
            for sid, steps in plans.items():
                rows = np.flatnonzero(wants & (framed_as == sid))
                if steps is None or not len(rows):
                    continue
                columns = dict(compiled[sid][1])
                good, found = avro_batch.read(data, start[rows], end[rows], steps, {f: arrow_types[o] for o, f in columns.items()})
                rows = rows[good]
                left[rows] = False
                order.append(rows)
                statuses += [OK] * len(rows)
                ids += [sid] * len(rows)
                for o, (part, kind) in enumerate(zip(parts, arrow_types)):
                    part.append(found[columns[o]] if o in columns else pa.nulls(len(rows), kind))
            rest, fields = np.flatnonzero(left), []
            for i in rest:
                status, sid, out = decode_value(values[i].as_py(), compiled) if wants[i] else (None, None, None)
                statuses.append(status)
                ids.append(sid if sid is None or -(2**31) <= sid < 2**31 else None)
                fields.append(out if out is not None else empty)
            for part, column, kind in zip(parts, zip(*fields) if fields else [[] for _ in names], arrow_types):
                part.append(pa.array(column, kind))
            back = pa.array(np.argsort(np.concatenate([*order, rest]), kind="stable"))
            added = [pa.array(statuses, pa.string()), pa.array(ids, pa.int32()), *map(pa.concat_arrays, parts)]
            out_names = [*batch.schema.names, "decode_status", "schema_id", *("avro_" + n for n in names)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(column.take(back) for column in added)], names=out_names)

    return run


def decode_framed(
    df: DataFrame, registry: dict[int, str], value_col: str = "value", want_col: str | None = None
) -> DataFrame:
    """Append the decoded datum of ``value_col`` to every row.

    Adds ``decode_status`` (ok, tombstone, bad_frame, unknown_schema,
    bad_body; null where ``want_col`` is false and decoding was skipped),
    ``schema_id`` (when the frame is readable) and one ``avro_<name>`` column
    per entry of ``DECODED_FIELDS``, null where the schema lacks the field.
    Rows are neither added nor removed.
    """
    ddl = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
        + ["decode_status string", "schema_id int"]
        + [f"avro_{n} {s}" for n, _, s in DECODED_FIELDS]
    )
    return df.mapInArrow(_decoder(registry, value_col, want_col), ddl)

