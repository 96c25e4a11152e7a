"""Record headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def header_last_value(headers: Column | str, name: str) -> Column:
    """UTF-8 text of the last header in array order whose key equals ``name``
    exactly; null when ``headers`` is null or holds no such header."""
    h = F.col(headers) if isinstance(headers, str) else headers
    last = F.try_element_at(F.filter(h, lambda x: x["key"] == F.lit(name)), F.lit(-1))
    return last["value"].cast("string")
