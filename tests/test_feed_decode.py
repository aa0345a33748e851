"""Body and event checks of the change-feed decoder on hand-written deliveries.

All request bodies below are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from shadowsync.operators import feed as FD

MAPPINGS = [("m1", "db1", "public", "orders", "db1", "public", "orders", 1)]
CATALOG = [
    ("target", "db1", "public", "orders", 1, "id", "int8", "base", True, None, 1, None),
    ("target", "db1", "public", "orders", 2, "qty", "int4", "base", True, None, None, None),
    ("target", "db1", "public", "orders", 3, "note", "text", "base", False, None, None, None),
    ("target", "db1", "public", "orders", 4, "meta", "jsonb", "base", False, None, None, None),
    ("target", "db1", "public", "orders", 5, "at", "timestamptz", "base", False, None, None, None),
]


def ev(**kw):
    base = {"op": "c", "key": {"id": 1}, "after": {"id": 1, "qty": 2},
            "source": {"database_name": "db1", "schema_name": "public", "table_name": "orders",
                       "ts_hlc": "100.0000000001"}}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def batch(*events):
    return json.dumps({"payload": list(events), "length": len(events)})


@pytest.fixture(scope="module")
def decoded(spark):
    from shadowsync.sources.tables import SCHEMAS
    bodies = [
        (1, '{"resolved": "5.0000000001"}'),
        (2, '{"resolved": "5.1"} trailing'),
        (3, '[1, 2]'),
        (4, '{"resolved": "   "}'),
        (5, '{"length": 1}'),
        (6, '{"payload": {}, "length": 1}'),
        (7, '{"payload": [{}], "length": 1.0}'),
        (8, '{"payload": [{}], "length": 2}'),
        (9, '{"payload": [], "length": 0}'),
        (10, batch(ev())),
        (11, batch(ev(op="x"))),
        (12, batch(ev(op=..., after=...))),
        (13, batch(ev(key=...))),
        (14, batch(ev(key=5))),
        (15, batch(ev(source={"database_name": "db1"}))),
        (16, batch(ev(source=..., topic="db1.public"))),
        (17, batch(ev(source=..., topic='db1.public."orders"', key=[3], after={"id": 3, "qty": 1}, op=...))),
        (18, batch(ev(after={"id": 1, "qty": "12x"}))),
        (19, batch(ev(after={"id": 1}))),
        (20, batch(ev(key=[1, 2]))),
        (21, batch(ev(), ev(source={"database_name": "db1", "schema_name": "public", "table_name": "other"}))),
        (22, batch(ev(after={"id": " +7 ", "qty": 1, "note": {"b": 1, "aa": [1, 2]},
                             "meta": {"z": 1, "a": None}, "at": "2026-01-02T03:04:05+02:00"}))),
        (23, '{"payload": [{}], "length": "1"}'),
    ]
    req = spark.createDataFrame([(s, "m1", None, b) for s, b in bodies], SCHEMAS["feed_requests"])
    mt = spark.createDataFrame(MAPPINGS, SCHEMAS["mapping_tables"])
    cat = spark.createDataFrame(CATALOG, SCHEMAS["catalog_columns"])
    return FD.decode(req, mt, cat).cache()


def outcome(decoded, seq):
    r = decoded.filter(F.col("request_seq") == seq).select("kind", "reason", "outcome", "first_error").first()
    return r.asDict()


@pytest.mark.parametrize("seq,reason", [
    (2, "invalid_json"), (3, "not_object"), (4, "bad_resolved"), (5, "no_payload"),
    (6, "payload_not_array"), (7, "bad_length"), (8, "length_mismatch"), (9, "empty_payload"),
    (23, "bad_length"),
])
def test_body_reasons(decoded, seq, reason):
    o = outcome(decoded, seq)
    assert o["kind"] == "rejected" and o["reason"] == reason and o["first_error"] == reason


def test_watermark_and_accepted(decoded):
    assert outcome(decoded, 1)["outcome"] == "watermark"
    assert outcome(decoded, 10)["outcome"] == "accepted"


@pytest.mark.parametrize("seq,err", [
    (11, "bad_op"), (12, "no_op"), (13, "no_key"), (14, "bad_key"), (15, "bad_source"),
    (16, "bad_topic"), (20, "key_length"), (21, "unmapped_table"),
])
def test_bad_requests(decoded, seq, err):
    o = outcome(decoded, seq)
    assert o["outcome"] == "bad_request" and o["first_error"] == err


def test_typing_errors(decoded):
    assert outcome(decoded, 18) == {"kind": "row_batch", "reason": None, "outcome": "internal_error",
                                    "first_error": "bad_value"}
    assert outcome(decoded, 19)["first_error"] == "not_null"


def test_wrapped_event_quoted_table(decoded):
    o = outcome(decoded, 17)
    assert o["outcome"] == "accepted"
    r = FD.resolve_source(decoded).filter("request_seq = 17").first()
    assert (r.database_name, r.schema_name, r.table_name) == ("db1", "public", "orders")
    assert FD.decode_events(decoded).filter("request_seq = 17").first().hlc is None


def test_typed_image(decoded):
    ch = FD.changes(decoded).filter("request_seq = 22").first()
    row = json.loads(ch.row_json)
    assert ch.key_json == '{"id":7}'
    assert row["id"] == 7 and row["qty"] == 1
    assert row["note"] == '{"b": 1, "aa": [1, 2]}'
    assert row["meta"] == '{"a":null,"z":1}'
    assert row["at"] == "2026-01-02T01:04:05.000000Z"
