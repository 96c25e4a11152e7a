"""Per-key fold of price and volume ticks into a quote summary.

The unified processor applies ticks one at a time to a stored quote.  After
all ticks its state is an ordinary aggregate per key:

* open / spot: the price of the first / last price tick in tick order,
* low / high:  the least / greatest price,
* volume:      the volume of the last volume tick (a running total at the
               source, so it is replaced and never summed),
* counts of price ticks, volume ticks and all ticks.

Tick order is a tuple of columns.  Ordering ``min_by``/``max_by`` by a struct
forces Spark's sort-based aggregate, so when the order can be split into
*group columns* and a packed ``decimal(38,0)`` sequence, the fold runs in two
hash aggregates instead:

1. per (key, group columns), ordered by the packed sequence; this is the
   heavy stage and it combines map-side, so a key holding a large share of
   all ticks is reduced to one row per task before any shuffle;
2. per key, over the few partial rows, ordered by the full tuple.

Both stages use built-in aggregates only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickloom.schemas import KEY

_SEQ_TYPE = DecimalType(38, 0)
_MINOR = 10**20
_MINOR_SHIFT = 2**63
_MAJOR_SHIFT = 5 * 10**17


def _big(n: int) -> Column:
    return F.lit(Decimal(n)).cast(_SEQ_TYPE)


def pack_seq(major: Column, minor: Column) -> Column:
    """Pack two bigints into one ``decimal(38,0)`` ordered like the pair.

    ``minor`` may be any bigint; ``major`` must lie within +-5e17 (for
    example microseconds since 1970 for any date within 15,000 years).
    """
    hi = (major.cast(_SEQ_TYPE) + _big(_MAJOR_SHIFT)) * _big(_MINOR)
    return (hi + minor.cast(_SEQ_TYPE) + _big(_MINOR_SHIFT)).cast(_SEQ_TYPE)


_WIDE_MINOR = 10**18


def pack_seq_wide(major: Column, minor: Column) -> Column:
    """Like ``pack_seq`` with the bounds swapped: ``major`` may be any bigint
    (a log position), ``minor`` must lie within +-5e17 (for example epoch
    milliseconds)."""
    hi = (major.cast(_SEQ_TYPE) + _big(_MINOR_SHIFT)) * _big(_WIDE_MINOR)
    return (hi + minor.cast(_SEQ_TYPE) + _big(_MAJOR_SHIFT)).cast(_SEQ_TYPE)


def seq_major(seq: Column) -> Column:
    rem = seq % _big(_MINOR)
    return ((seq - rem) / _big(_MINOR)).cast("bigint") - F.lit(_MAJOR_SHIFT)


def seq_minor(seq: Column) -> Column:
    rem = seq % _big(_MINOR)
    return (rem - _big(_MINOR_SHIFT)).cast("bigint")


@dataclass(frozen=True)
class TickOrder:
    """How ticks are ordered.

    ``columns``: the full order, as expressions over a tick row.
    ``packed``:  optional fast form: ``(seq, groups, rank)`` where ``seq`` is
    a ``decimal(38,0)`` that orders ticks sharing the ``groups`` columns, and
    ``rank(seq_col)`` rebuilds the full order (a struct) from a group's seq
    column, with the group columns available by name.
    """

    columns: tuple[Column, ...]
    packed: tuple[Column, tuple[str, ...], Callable[[Column], Column]] | None = None


def record_order(ts: str = "timestamp", topic: str = "topic", partition: str = "partition", offset: str = "offset") -> TickOrder:
    """Order of topic records: (timestamp, topic, partition, offset)."""
    seq = pack_seq(F.unix_micros(F.col(ts)), F.col(offset))
    return TickOrder(
        columns=(F.col(ts), F.col(topic), F.col(partition), F.col(offset)),
        packed=(
            seq,
            (topic, partition),
            lambda s: F.struct(seq_major(s), F.col(topic), F.col(partition), seq_minor(s)),
        ),
    )


SUMMARY_COLUMNS = ["open", "low", "high", "spot", "n_prices", "volume", "n_volumes", "ver"]


def summarize(
    ticks: DataFrame, order: TickOrder, key: list[str] | None = None, maxima: dict[str, Column] | None = None
) -> DataFrame:
    """One row per key with a tick: ``key + SUMMARY_COLUMNS``.

    ``ticks`` needs the key columns, ``kind`` ('price' or 'volume'),
    ``price``, ``volume`` and whatever the order refers to.  Price columns
    are null for keys without price ticks, ``volume`` for keys without
    volume ticks.  ``maxima`` adds the maximum of further expressions, by
    output name.
    """
    key = key or KEY
    maxima = maxima or {}
    is_price = F.col("kind") == "price"
    is_volume = F.col("kind") == "volume"
    if order.packed is None:
        o = F.struct(*order.columns)
        return ticks.groupBy(*key).agg(
            F.min_by(F.col("price"), F.when(is_price, o)).alias("open"),
            F.min(F.when(is_price, F.col("price"))).alias("low"),
            F.max(F.when(is_price, F.col("price"))).alias("high"),
            F.max_by(F.col("price"), F.when(is_price, o)).alias("spot"),
            F.count(F.when(is_price, F.lit(1))).alias("n_prices"),
            F.max_by(F.col("volume"), F.when(is_volume, o)).alias("volume"),
            F.count(F.when(is_volume, F.lit(1))).alias("n_volumes"),
            F.count(F.lit(1)).alias("ver"),
            *[F.max(e).alias(name) for name, e in maxima.items()],
        )

    seq, groups, rank = order.packed
    partial = (
        ticks.withColumn("_seq", seq)
        .groupBy(*key, *groups)
        .agg(
            F.min(F.when(is_price, F.col("_seq"))).alias("_p_first"),
            F.min_by(F.col("price"), F.when(is_price, F.col("_seq"))).alias("_open"),
            F.max(F.when(is_price, F.col("_seq"))).alias("_p_last"),
            F.max_by(F.col("price"), F.when(is_price, F.col("_seq"))).alias("_spot"),
            F.min(F.when(is_price, F.col("price"))).alias("_low"),
            F.max(F.when(is_price, F.col("price"))).alias("_high"),
            F.count(F.when(is_price, F.lit(1))).alias("_np"),
            F.max(F.when(is_volume, F.col("_seq"))).alias("_v_last"),
            F.max_by(F.col("volume"), F.when(is_volume, F.col("_seq"))).alias("_vol"),
            F.count(F.when(is_volume, F.lit(1))).alias("_nv"),
            F.count(F.lit(1)).alias("_n"),
            *[F.max(e).alias(name) for name, e in maxima.items()],
        )
    )
    return partial.groupBy(*key).agg(
        F.min_by(F.col("_open"), F.when(F.col("_np") > 0, rank(F.col("_p_first")))).alias("open"),
        F.min(F.col("_low")).alias("low"),
        F.max(F.col("_high")).alias("high"),
        F.max_by(F.col("_spot"), F.when(F.col("_np") > 0, rank(F.col("_p_last")))).alias("spot"),
        F.sum(F.col("_np")).alias("n_prices"),
        F.max_by(F.col("_vol"), F.when(F.col("_nv") > 0, rank(F.col("_v_last")))).alias("volume"),
        F.sum(F.col("_nv")).alias("n_volumes"),
        F.sum(F.col("_n")).alias("ver"),
        *[F.max(F.col(name)).alias(name) for name in maxima],
    )
