import os

from tickloom.plans import feeds, quotes


def test_snapshot_generations(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "quotes")
    assert quotes.current_quotes(spark, out) is None
    g0 = quotes.write_quote_snapshot(spark, root, out)
    g1 = quotes.write_quote_snapshot(spark, root, out)
    assert g0 != g1 and g1.endswith("generation=1")
    assert os.path.isdir(g0)  # the earlier generation is kept, not deleted
    assert quotes.current_quotes(spark, out).count() == quotes.quote_snapshot(spark, root).count()


def test_ingest_writes_ticks_and_rejects_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    path = feeds.run_feed_ingest(spark, root, os.path.join(scratch, "ticks"))
    written = spark.read.parquet(path)
    assert written.where("outcome = 'tick'").count() == feeds.feed_ticks(spark, root).count()
    assert written.where("outcome = 'reject'").count() == feeds.feed_rejects(spark, root).count()
    path = feeds.run_avro_ingest(spark, root, os.path.join(scratch, "ingest"))
    written = spark.read.parquet(path)
    assert written.where("outcome = 'row'").count() == feeds.feed_avro_ingest(spark, root).count()
    assert written.where("outcome = 'reject'").count() == feeds.feed_avro_ingest_rejects(spark, root).count()
