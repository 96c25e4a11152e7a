"""Arrays of ``(kind, start, end)`` spans as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def listed(spans: str) -> Column:
    """``kind:start:end`` of each span in turn, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
