"""A bitmap of fixed size that tells which keys cannot be in a set.

Joining a column of whole texts to a list of keys shuffles the texts.  Most
of them need not move: the keys set bits in a bitmap of ``SLOTS`` bits, which
is small enough to broadcast whatever the number of keys, and a text whose
bit is clear is certainly not in the set.  Keys that share a bit by chance
only take the longer way; they never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 32768
SLOTS = 256 * PART_BITS  # 1 MiB in all


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def slot_bitmap(keys: DataFrame, key: Column) -> DataFrame:
    """The bitmap of ``key``, as at most 256 rows of 4 KiB."""
    slot = _slot(key)
    return (
        keys.select(F.floor(slot / PART_BITS).cast("int").alias("slot_part"), (slot % PART_BITS).alias("slot_bit"))
        .groupBy("slot_part")
        .agg(F.bitmap_construct_agg("slot_bit").alias("slot_bits"))
    )


def mark_possible(df: DataFrame, key: Column, bitmap: DataFrame, flag: str) -> DataFrame:
    """Add the boolean column ``flag``: false where ``key`` is certainly not
    among the keys of ``bitmap``."""
    slot = _slot(key)
    bit = slot % PART_BITS
    byte = F.conv(F.hex(F.substring(F.col("slot_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.coalesce(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1, F.lit(False))
    return (
        df.join(F.broadcast(bitmap), F.floor(slot / PART_BITS).cast("int") == F.col("slot_part"), "left")
        .withColumn(flag, is_set)
        .drop("slot_part", "slot_bits")
    )
