import datetime as dt
import os
from decimal import Decimal

from helpers import golden_rows, TICK_SCHEMA
from pyspark.sql import functions as F

from tickloom.functions.formats import instant_text
from tickloom.streaming import jobs, live

COLS = ["topic", "partition", "offset", "market", "ticker", "trade_date", "spot", "open", "low", "high", "change", "volume", "ver"]


def _stage(spark, rows, folder, parts):
    """Write the rows as ``parts`` files, one after another, in tick order."""
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_snapshot_stream_equals_batch(spark, scratch):
    from tickloom.operators import quotes

    rows = golden_rows()
    stage = os.path.join(scratch, "ticks")
    out = os.path.join(scratch, "out")
    # Deliver the later half first: the live table still follows tick order.
    _stage(spark, rows[8:] + rows[:8], stage, 3)
    s = spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stage)
    jobs.run_to_end([jobs.upsert_sink(live.snapshot(s), out, "snap", ["market", "ticker", "trade_date"])])
    cols = ["market", "ticker", "trade_date", "spot", "open", "low", "high", "change", "volume", "ver"]
    got = jobs.read_upserts(spark, out, "snap", ["market", "ticker", "trade_date"]).select(*cols)
    want = quotes.quote_snapshot(spark.createDataFrame(rows, TICK_SCHEMA)).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_readers_of_upserts_start_from_the_last_compaction(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 3)
    for i in range(8):
        spark.createDataFrame([("a", i), (f"only {i}", i)], "k string, v int").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        rows = spark.readStream.schema("k string, v int").parquet(f"{scratch}/in").groupBy("k").agg(F.max("v").alias("v"))
        jobs.run_to_end([jobs.upsert_sink(rows, f"{scratch}/out", "t", ["k"])])
    want = [("a", 7)] + [(f"only {i}", i) for i in range(8)]
    found = jobs.read_upserts(spark, f"{scratch}/out", "t", ["k"])
    assert sorted(map(tuple, found.collect())) == want
    read = [f.split("/")[-2] for f in found.inputFiles()]
    assert {"generation=5", "batch_id=6", "batch_id=7"} <= set(read) and "generation=2" not in read
    assert sorted(map(tuple, jobs.read_upserts(spark, f"{scratch}/out", "t", ["k"], before=5).collect())) == want


def test_each_move_of_a_price_alerts_once(spark, scratch):
    # Made-up prices in percent of the open, with volumes between them.
    moves = [100, 104, 105, 107, None, 106, 101, 106, 94, 93, None, 100, 95]
    first = golden_rows()[0]
    rows = [
        (("p" if m else "v"), 0, i, first[3] + dt.timedelta(seconds=i), "M", "X", first[6], "price" if m else "volume", m and Decimal(m), None if m else Decimal(1), None)
        for i, m in enumerate(moves)
    ]
    for parts in (1, 5):
        stage, out = os.path.join(scratch, f"in{parts}"), os.path.join(scratch, f"out{parts}")
        for half in (rows[:6], rows[6:]):
            _stage(spark, half, stage, parts)
            s = spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stage)
            jobs.run_to_end([jobs.append_sink(live.price_alerts(s), out, "alerts")])
        found = spark.read.parquet(os.path.join(out, "alerts")).orderBy("ver").collect()
        assert [(r.ver, r.direction, int(r.spot)) for r in found] == [(3, "up", 105), (8, "up", 106), (9, "down", 94), (13, "down", 95)]
        assert [r.timestamp for r in found] == [rows[r.ver - 1][3].replace(tzinfo=None) for r in found]
