"""Writing registry-framed Avro values, a batch at a time.

The counterpart of ``tickloom.sources.avro``: rows become values framed with
the id of their topic's schema.  Each field of a batch is turned into bytes in
one step, and the fields of all rows are then put in their places together, so
that no row is handled on its own.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.avro import load_registry

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN_SCHEMA = "unknown_schema"
NULL_FIELD = "null_field"

#: Avro types that can be written, and whether their bytes follow a length.
_HAS_LENGTH = {"int": False, "long": False, "bytes": True, "string": True}


class Field(NamedTuple):
    """How a field is written.  ``branches`` are the positions of null and of
    the value in the field's union; without a union there are none."""

    name: str
    has_length: bool
    branches: tuple[int, int] | None


def field_plan(schema: str) -> list[Field]:
    """The fields of a record schema in order.  Raises ``ValueError`` for
    types other than int, long, bytes and string, alone or with null."""
    record = json.loads(schema)
    plan = []
    for field in record["fields"]:
        options = field["type"] if isinstance(field["type"], list) else [field["type"]]
        plain = [o["type"] if isinstance(o, dict) else o for o in options]
        values = [i for i, kind in enumerate(plain) if kind != "null"]
        if len(values) != 1 or plain[values[0]] not in _HAS_LENGTH or len(plain) > 2:
            raise ValueError(f"field {field['name']} of schema {record.get('namespace')}.{record.get('name')} has a type that cannot be written: {field['type']}")
        branches = (plain.index("null"), values[0]) if "null" in plain else None
        plan.append(Field(field["name"], _HAS_LENGTH[plain[values[0]]], branches))
    return plan


def topic_writers(schemas: DataFrame) -> dict[str, tuple[int, str]]:
    """Per topic the id and text of the schema that its values are written
    with: the first version registered for the subject ``<topic>-value``, which
    all readers know.  The size of the registry is checked."""
    first = (
        schemas.where(F.col("subject").endswith("-value"))
        .groupBy("subject")
        .agg(F.min_by(F.struct("schema_id", "schema"), F.struct("version", "schema_id")).alias("first"))
        .select("subject", "first.*")
    )
    registry = load_registry(first)
    return {r["subject"].removesuffix("-value"): (r["schema_id"], registry[r["schema_id"]]) for r in first.select("subject", "schema_id").collect()}


#: Bytes of many rows, one after another, and the number of bytes of each row.
Piece = tuple[np.ndarray, np.ndarray]


def _varints(values: np.ndarray) -> Piece:
    """Zig-zag numbers in groups of seven bits, low ones first."""
    values = values.astype(np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    groups = zigzag[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    more = np.zeros(groups.shape, dtype=bool)
    more[:, :-1] = groups[:, 1:] > 0
    used = np.concatenate([np.ones((len(values), 1), dtype=bool), more[:, :-1]], axis=1)
    data = (groups & np.uint64(0x7F)).astype(np.uint8) | (more.astype(np.uint8) << 7)
    return data[used], used.sum(axis=1)


def _contents(column: pa.Array) -> Piece:
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8))[ends[0] : ends[-1]], np.diff(ends)


def _only(piece: Piece, rows: np.ndarray) -> Piece:
    """The piece with the bytes of all other rows removed."""
    data, sizes = piece
    return data[np.repeat(rows, sizes)], np.where(rows, sizes, 0)


def _joined(pieces: list[Piece]) -> pa.Array:
    """For each row its bytes of all pieces in turn."""
    sizes = np.stack([size for _, size in pieces], axis=1)
    ends = np.cumsum(sizes)
    starts = (ends - sizes.ravel()).reshape(sizes.shape)
    out = np.empty(ends[-1], dtype=np.uint8)
    for i, (data, size) in enumerate(pieces):
        out[np.repeat(starts[:, i] - (np.cumsum(size) - size), size) + np.arange(len(data))] = data
    offsets = np.append(starts[:, 0], ends[-1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def encode_batch(columns: dict[str, pa.Array], n_rows: int, schema_id: int, plan: list[Field]) -> tuple[pa.Array, np.ndarray]:
    """Framed values of all rows, and which of them lack a required field
    (their values mean nothing)."""
    frame = np.frombuffer(b"\x00" + schema_id.to_bytes(4, "big", signed=True), dtype=np.uint8)
    pieces: list[Piece] = [(np.tile(frame, n_rows), np.full(n_rows, 5))]
    lacking = np.zeros(n_rows, dtype=bool)
    for field in plan:
        column = columns.get(field.name, pa.nulls(n_rows, pa.binary() if field.has_length else pa.int64()))
        known = column.is_valid().to_numpy(zero_copy_only=False)
        if field.branches:
            pieces.append(_varints(np.where(known, field.branches[1], field.branches[0])))
        else:
            lacking |= ~known
        if field.has_length:
            contents = _only(_contents(column), known)
            pieces += [_only(_varints(contents[1]), known), contents]
        else:
            pieces.append(_only(_varints(column.fill_null(0).to_numpy(zero_copy_only=False)), known))
    return _joined(pieces), lacking


def encode_framed(df: DataFrame, writers: dict[str, tuple[int, str]], fields: list[str], want_col: str) -> DataFrame:
    """Append ``value``, the columns ``fields`` framed for the row's ``topic``,
    and ``encode_reason``, which says why there is none: ``unknown_schema``
    or ``null_field``.

    Both are null where ``want_col`` is false.  Rows are neither added nor
    removed.  Works on batch and streaming DataFrames.
    """
    plans = {topic: (schema_id, field_plan(schema)) for topic, (schema_id, schema) in writers.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = batch.column("topic").to_numpy(zero_copy_only=False)
            left = batch.column(want_col).to_numpy(zero_copy_only=False).astype(bool)
            wanted = left.copy()
            order, values, reasons = [], [], []
            for topic, (schema_id, plan) in plans.items():
                rows = np.flatnonzero(left & (topics == topic))
                if len(rows):
                    part = {name: batch.column(name).take(pa.array(rows)) for name in fields}
                    value, lacking = encode_batch(part, len(rows), schema_id, plan)
                    values.append(pc.if_else(pa.array(lacking), pa.scalar(None, pa.binary()), value))
                    reasons += np.where(lacking, NULL_FIELD, None).tolist()
                    order.append(rows)
                    left[rows] = False
            rest = np.flatnonzero(left | ~wanted)
            values.append(pa.nulls(len(rest), pa.binary()))
            reasons += np.where(left[rest], UNKNOWN_SCHEMA, None).tolist()
            back = pa.array(np.argsort(np.concatenate([*order, rest]), kind="stable"))
            added = [pa.concat_arrays(values).take(back), pa.array(reasons, pa.string()).take(back)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "value", "encode_reason"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return df.mapInArrow(encode, ", ".join([*columns, "value binary", "encode_reason string"]))
