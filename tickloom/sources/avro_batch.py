"""Whole Arrow batches of framed Avro values decoded with numpy.

Records of one schema have their fields in the same order, so the reader
keeps one cursor per record and advances all of them a field at a time.  It
covers records of integers, strings and bytes, nullable or not, with ASCII
text; every other record - another type, a letter beyond ASCII, a truncated
or otherwise broken body - is left to the reader of single records, which
also names the reason of a rejection.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KINDS = {"int", "long", "string", "bytes"}


def plan(schema: dict) -> list[tuple[str, int | None]] | None:
    """``(kind, branch of null)`` of each field, or None where a field has a
    type that this reader does not cover."""
    steps = []
    for field in schema.get("fields", []):
        kind, null = field["type"], None
        if isinstance(kind, list):
            if len(kind) != 2 or "null" not in kind:
                return None
            null = kind.index("null")
            kind = kind[1 - null]
        kind = kind.get("type") if isinstance(kind, dict) else kind
        if not isinstance(kind, str) or kind not in _KINDS:
            return None
        steps.append((kind, null))
    return steps


class _Cursors:
    """Positions in ``data``, one a record, and whether each is still good."""

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, at.astype(np.int64), end.astype(np.int64)
        self.good = np.ones(len(at), dtype=bool)

    def number(self, rows: np.ndarray) -> np.ndarray:
        """The zig-zag number of each record in ``rows``, others 0."""
        value, active = np.zeros(len(self.at), dtype=np.uint64), rows & self.good
        for shift in range(0, 70, 7):
            if not active.any():
                break
            inside = self.at < self.end
            self.good &= inside | ~active
            active = active & inside
            byte = self.data[np.where(active, self.at, 0)].astype(np.uint64)
            value |= np.where(active, (byte & np.uint64(127)) << np.uint64(shift), np.uint64(0))
            self.at += active
            active = active & (byte > 127)
        self.good &= ~active
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def skip(self, length: np.ndarray) -> None:
        fits = (length >= 0) & (length <= self.end - self.at)
        self.good &= fits
        self.at += np.where(fits, length, 0)


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces in one, and the offsets of the pieces."""
    offsets = np.concatenate([[0], np.cumsum(length)])
    return data[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])], offsets


def read(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, steps: list[tuple[str, int | None]], wanted: dict[int, pa.DataType]
) -> tuple[np.ndarray, dict[int, pa.Array]]:
    """Which records were read, and for these the ``wanted`` fields (place in
    the record: type).  ``start`` and ``end`` bound each body in ``data``."""
    cursors, found = _Cursors(data, start, end), {}
    every = np.ones(len(start), dtype=bool)
    for i, (kind, null) in enumerate(steps):
        present = every
        if null is not None:
            branch = cursors.number(every)
            cursors.good &= (branch == 0) | (branch == 1)
            present = branch != null
        number = cursors.number(present)
        if kind in ("int", "long"):
            if i in wanted and pa.types.is_int32(wanted[i]):
                cursors.good &= number == number.astype(np.int32)
            found[i] = (present, number, None)
            continue
        at = cursors.at.copy()
        cursors.skip(number)
        found[i] = (present, at, number)
        if kind == "string":
            length = np.where(cursors.good, number, 0)
            text, offsets = _gather(data, at, length)
            foreign = np.concatenate([[0], np.cumsum(text > 127)])
            cursors.good &= foreign[offsets[1:]] == foreign[offsets[:-1]]
    good = cursors.good & (cursors.at == cursors.end)
    columns = {}
    for i, kind in wanted.items():
        present, first, length = (None if v is None else v[good] for v in found[i])
        if length is None:
            columns[i] = pa.array(first, mask=~present).cast(kind)
            continue
        content, offsets = _gather(data, first, length)
        buffers = [pa.array(present).buffers()[1], pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
        columns[i] = pa.Array.from_buffers(kind, len(first), buffers)
    return good, columns


def frames(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``data, start, end, schema id`` of binary values; the id is -1 where a
    value is null or has no frame."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(1, np.uint8)
    bounds = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    start, end = bounds[:-1], bounds[1:]
    framed = (end - start >= 5) & values.is_valid().to_numpy(zero_copy_only=False)
    at = np.where(framed, start, 0)
    last = len(data) - 1
    digits = [data[np.minimum(at + k, last)].astype(np.int64) for k in range(5)]
    schema_id = (digits[1] << 24) | (digits[2] << 16) | (digits[3] << 8) | digits[4]
    return data, start + 5, end, np.where(framed & (digits[0] == 0), schema_id, -1)
