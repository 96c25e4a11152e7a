"""Captured changes as topic records, and back."""

import json
import random

import pyarrow as pa
import pytest
from helpers import avro_bytes, avro_str, zigzag
from pyspark.sql import functions as F
from tickloom.operators.gaps import missing_changes
from tickloom.operators.publish import topic_records
from tickloom.plans.cdc import change_log
from tickloom.plans.tables import registry, table
from tickloom.schemas import CHANGE_ENVELOPE
from tickloom.sources.avro_write import encode_batch, field_plan, topic_writers
from tickloom.sources.changes import ROW_COLUMNS, decoded_row
from tickloom.sources.feeds import avro_ingest
from tickloom.streaming import jobs

SCHEMA = {
    "type": "record",
    "name": "R",
    "fields": [
        {"name": "n", "type": "long"},
        {"name": "s", "type": "string"},
        {"name": "b", "type": ["null", {"type": "bytes"}]},
        {"name": "absent", "type": ["string", "null"]},
    ],
}


def test_batches_are_encoded_as_single_values_are():
    draw = random.Random(4)
    edges = [0, -1, 1, 63, 64, -64, -65, 2**31, 2**63 - 1, -(2**63)]
    rows = [(draw.choice([*edges, draw.getrandbits(40)]), "é" * draw.randint(0, 90), draw.choice([None, b"", draw.randbytes(200)])) for _ in range(400)]
    n, s, b = zip(*rows)
    values, lacking = encode_batch({"n": pa.array(n), "s": pa.array(s), "b": pa.array(b, pa.binary())}, len(rows), 7, field_plan(json.dumps(SCHEMA)))
    assert not lacking.any()
    for (n, s, b), value in zip(rows, values.to_pylist()):
        assert value == b"\0\0\0\0\7" + zigzag(n) + avro_str(s) + (zigzag(0) if b is None else zigzag(1) + avro_bytes(b)) + zigzag(1)


def test_types_that_cannot_be_written_are_named():
    with pytest.raises(ValueError, match="field x "):
        field_plan(json.dumps({"type": "record", "name": "R", "fields": [{"name": "x", "type": {"type": "array", "items": "int"}}]}))


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def writers(spark, root):
    return topic_writers(table(spark, root, "avro_schemas"))


def as_records(records):
    """Published records in the row shape of a topic, the log position as offset."""
    return records.select("key", "value", "topic", F.lit(0).alias("partition"), F.col("lsn").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "headers")


def test_consumers_read_back_the_captured_rows(spark, root, writers):
    assert {topic: schema_id for topic, (schema_id, _) in writers.items()} == {
        "postgres_stock_price_feed": 1, "postgres_stock_volume_feed": 2, "postgres_stock_company_profile": 3
    }
    changes = change_log(spark, root)
    records = topic_records(changes, writers)
    assert records.where("reason is not null").count() == 0
    got = avro_ingest(as_records(records), registry(spark, root)).select(F.col("offset").alias("lsn"), "topic", *ROW_COLUMNS)
    kept = changes.where("source.schema = 'stock' and op <> 'd'")
    want = kept.select("source.lsn", F.concat(F.lit("postgres_stock_"), "source.table"), *decoded_row(F.col("after")))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    deleted = records.where("value is null")
    assert deleted.where("size(headers) = 0").count() == deleted.count() == changes.where("source.schema = 'stock' and op = 'd'").count()


def change(table="price_feed", op="u", lsn=1, schema="stock", **row):
    values = tuple(({"id": "i", "market": "M", "ticker": "T", "trade_date": 1, "price": b"\x01", "volume": b"\x02", "company_name": "C", "ver": 1, "created": 5, "lastupd": 6} | row)[c] for c in ROW_COLUMNS)
    source = ("1", "c", "n", 0, "false", "db", schema, table, 1, lsn)
    return (values if op == "d" else None, None if op == "d" or row.get("gone") else values, source, op, 0)


def test_changes_that_cannot_be_encoded_say_why(spark, writers):
    rows = [change(), change(ver=None), change(price=None), change(volume=None), change(gone=True), change(table="other"), change(op="t"), change(op="d"), change(schema="x")]
    found = topic_records(spark.createDataFrame(rows, CHANGE_ENVELOPE).coalesce(1), writers).collect()
    assert [r["reason"] for r in found] == [None, "null_field", "null_field", None, "no_row", "unknown_schema", "unknown_op", None]
    assert [r["value"] is None for r in found] == [False, True, True, False, True, True, True, True]
    assert bytes(found[0]["key"]) == b"Struct{market=M,ticker=T,trade_date=1}"


def test_missing_changes_are_those_without_a_record(spark, root, writers):
    # Made-up changes: repeated ones, one version on two log positions, and deletes.
    rows = [change(ver=v, lsn=v) for v in range(1, 6)] + [change(ver=2, lsn=2), change(ver=3, lsn=30, price=b"\x07"), change(op="d", lsn=99), change(id=None), change(table="volume_feed", ver=3)]
    changes = spark.createDataFrame(rows, CHANGE_ENVELOPE)
    sent = as_records(topic_records(changes.where("source.table = 'price_feed' and after.ver in (1, 4, 5)"), writers))
    found = missing_changes(changes, sent, registry(spark, root))
    assert sorted((r.source.table, r.after.ver, r.source.lsn) for r in found.collect()) == [("price_feed", 2, 2), ("price_feed", 3, 30), ("volume_feed", 3, 1)]
    repaired = as_records(topic_records(found, writers))
    assert missing_changes(changes, sent.union(repaired), registry(spark, root)).count() == 0


def test_only_names_of_changes_are_compared_with_records(spark, root, writers):
    changes = spark.createDataFrame([change()], CHANGE_ENVELOPE)
    plan = missing_changes(changes, as_records(topic_records(changes, writers)), registry(spark, root))._jdf.queryExecution().optimizedPlan()
    joins, found = [plan], []
    while joins:
        node = joins.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join" and "LeftAnti" in node.toString().splitlines()[0]:
            found.append([a.name() for a in (children[0].output().apply(i) for i in range(children[0].output().size()))])
        joins += children
    assert found == [["topic", "id", "ver"]]


def test_restarts_publish_every_change_once(spark, writers, scratch):
    rows = [change(lsn=i, ver=None if i % 7 == 0 else i) for i in range(40)]
    for part in (rows[:25], rows[25:], []):
        spark.createDataFrame(part, CHANGE_ENVELOPE).write.mode("append").parquet(f"{scratch}/in")
        jobs.run_to_end(jobs.start_publish(spark.readStream.schema(CHANGE_ENVELOPE).parquet(f"{scratch}/in"), writers, f"{scratch}/out"))
    assert sorted(r["lsn"] for r in jobs.read_published(spark, f"{scratch}/out").collect()) == [i for i in range(40) if i % 7]
    assert sorted(r["lsn"] for r in jobs.read_unpublished(spark, f"{scratch}/out").collect()) == [0, 7, 14, 21, 28, 35]


def test_kafka_gets_headers_and_each_rows_topic(spark, writers):
    rows = jobs.kafka_rows(topic_records(spark.createDataFrame([change(), change(table="volume_feed")], CHANGE_ENVELOPE), writers), None)
    assert rows.columns == ["key", "value", "topic", "headers"]
    assert sorted((r["topic"], bytes(r["headers"][0]["value"]).decode()) for r in rows.collect()) == [(t, t) for t in ("postgres_stock_price_feed", "postgres_stock_volume_feed")]
