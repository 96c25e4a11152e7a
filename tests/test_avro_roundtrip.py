"""Exact round trips through the Avro reader: values encoded by the test's
own encoder decode back unchanged, and every truncation is rejected."""

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import avro_bytes, avro_str, framed, zigzag
from tickloom.sources import avro

SCHEMA = {
    "type": "record",
    "name": "Value",
    "fields": [
        {"name": "id", "type": "string"},
        {"name": "market", "type": "string"},
        {"name": "ticker", "type": "string"},
        {"name": "trade_date", "type": {"type": "int", "logicalType": "date"}},
        {"name": "price", "type": {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}},
        {"name": "ver", "type": "int"},
        {"name": "created", "type": "long"},
        {"name": "lastupd", "type": "long"},
        {"name": "venue", "type": ["null", "string"], "default": None},
    ],
}
COMPILED = avro.compile_registry({9: json.dumps(SCHEMA)})
INT = st.integers(-(2**31), 2**31 - 1)
LONG = st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=300, deadline=None)
@given(
    st.text(), st.text(), st.text(), INT, st.binary(max_size=12), INT, LONG, LONG, st.one_of(st.none(), st.text())
)
def test_round_trip(id_, market, ticker, day, price, ver, created, lastupd, venue):
    body = (
        avro_str(id_) + avro_str(market) + avro_str(ticker) + zigzag(day) + avro_bytes(price)
        + zigzag(ver) + zigzag(created) + zigzag(lastupd)
        + (zigzag(0) if venue is None else zigzag(1) + avro_str(venue))
    )
    value = framed(9, body)
    status, sid, fields = avro.decode_value(value, COMPILED)
    assert (status, sid) == ("ok", 9)
    got = dict(zip([n for n, _, _ in avro.DECODED_FIELDS], fields))
    assert got == {
        "id": id_, "market": market, "ticker": ticker, "trade_date": day, "price": price, "volume": None,
        "company_name": None, "ver": ver, "created": created, "lastupd": lastupd,
    }
    for cut in range(5, len(value)):
        assert avro.decode_value(value[:cut], COMPILED)[0] == "bad_body", cut
    assert avro.decode_value(value + b"\x00", COMPILED)[0] == "bad_body"


RECORDS = st.lists(
    st.tuples(
        st.text("aZ9 \u00e9", max_size=4), INT, st.binary(max_size=9), LONG, st.one_of(st.none(), st.text("xy", max_size=3)),
        st.sampled_from(["whole", "cut", "longer", "other id", "bad magic", "null"]),
    ),
    max_size=12,
)


@settings(max_examples=300, deadline=None)
@given(RECORDS)
def test_batches_decode_as_single_records_do(records):
    values = []
    for text, day, price, created, venue, fate in records:
        body = avro_str(text) + avro_str("m") + avro_str("t") + zigzag(day) + avro_bytes(price) + zigzag(1) + zigzag(created) + zigzag(created)
        value = framed(9, body + (zigzag(0) if venue is None else zigzag(1) + avro_str(venue)))
        fates = {"whole": value, "cut": value[:-2], "longer": value + b"\x00", "other id": framed(77, body), "bad magic": b"\x01" + value[1:], "null": None}
        values.append(fates[fate])
    batch = pa.RecordBatch.from_arrays([pa.array([b"pad", *values], pa.binary()).slice(1)], names=["value"])
    (decoded,) = avro._decoder({9: json.dumps(SCHEMA)}, "value", None)(iter([batch]))
    names = [n for n, _, _ in avro.DECODED_FIELDS]
    for value, row in zip(values, decoded.to_pylist()):
        status, sid, fields = avro.decode_value(value, COMPILED)
        assert (row["decode_status"], row["schema_id"]) == (status, sid)
        assert [row["avro_" + n] for n in names] == (fields or [None] * len(names))
