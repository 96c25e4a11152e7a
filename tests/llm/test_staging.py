"""Bounded samples."""

from pyspark.sql import functions as F

from tickloom.llm.staging import first_by_hash


def test_a_sample_holds_the_lowest_hashes_and_few_rows_leave_their_task(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    sample = first_by_hash(rows, "doc_id", 100, 20_000)
    want = rows.orderBy(F.xxhash64(F.lit(0), "doc_id")).limit(100)
    assert [r[0] for r in sample.collect()] == [r[0] for r in want.collect()]
    place = F.xxhash64(F.lit(0), "doc_id")
    assert rows.where(place <= sample.agg(F.max(place)).first()[0]).count() == 100
    assert "Filter" in sample._jdf.queryExecution().optimizedPlan().toString()
    assert first_by_hash(rows, "doc_id", 30_000, 20_000).count() == 20_000
    assert first_by_hash(rows.limit(0), "doc_id", 10, 0).count() == 0
