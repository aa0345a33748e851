"""Request admission against a plain-Python reading of the rules, on every
landed request: routing, key normalisation and value typing."""

import json
import os
import re
from datetime import datetime

import pytest

from shadowsync.plans import replication as R
from shadowsync.sources.tables import Tables
from test_event_rules import decide, source_of

INT_RANGES = {"int2": (-32768, 32767), "int4": (-2**31, 2**31 - 1), "int8": (-2**63, 2**63 - 1)}
ISO = re.compile(r"\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)\s*")


def type_ok(v, sql_type, kind):
    t = sql_type.lower()
    if kind == "enum" or t == "uuid":
        return isinstance(v, str)
    if t in INT_RANGES:
        lo, hi = INT_RANGES[t]
        if isinstance(v, bool):
            return False
        if isinstance(v, int):
            return lo <= v <= hi
        if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
            return lo <= int(v) <= hi
        return False
    if t in ("float4", "float8"):
        if isinstance(v, bool):
            return False
        return isinstance(v, (int, float)) or (
            isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v) is not None)
    if t in ("timestamp", "timestamptz"):
        if not isinstance(v, str) or not ISO.fullmatch(v):
            return False
        try:
            datetime.fromisoformat(v.strip().replace("z", "Z"))
            return True
        except ValueError:
            return False
    return True


def configuration(spark, d):
    """Mapping rows by mapping, and destination columns by table."""
    t = Tables(spark, d)
    maps = {}
    for m in t["mapping_tables"].collect():
        maps.setdefault(m.mapping_id, []).append(m)
    cols = {}
    for c in t["catalog_columns"].filter("side = 'target'").collect():
        cols.setdefault((c.database_name, c.schema_name, c.table_name), []).append(c)
    return maps, cols


def table_of(m, cols):
    """Ordered columns and key columns of a mapping row's destination table."""
    dcols = sorted(cols.get((m.dest_database, m.dest_schema, m.dest_table), []), key=lambda c: c.ordinal)
    keys = [c.column_name for c in sorted((c for c in dcols if c.pk_position is not None), key=lambda c: c.pk_position)]
    return dcols, keys


def image_of(ev, op, keys):
    """The row image an event is typed from."""
    key = ev["key"]
    nkey = dict(zip(keys, key)) if isinstance(key, list) else {k: v for k, v in key.items() if k in keys}
    return ev["after"] if op == "upsert" else nkey


def judge(payload, rows, cols):
    """Outcome and first error of a batch of events under the rows of its mapping."""
    decided = [decide(ev) for ev in payload]
    first_err = next((e for _, e, _ in decided if e), None)
    if first_err:
        return "bad_request", first_err
    src_db = min(m.source_database for m in rows)
    first = source_of(payload[0])
    for ev in payload:
        db, sch, tbl, _ = source_of(ev)
        if db != src_db:
            return "bad_request", "wrong_database"
        if not any(m.source_schema == sch and m.source_table == tbl for m in rows):
            return "bad_request", "unmapped_table"
        if (sch, tbl) != (first[1], first[2]):
            return "bad_request", "mixed_tables"
    m = next(m for m in rows if m.source_schema == first[1] and m.source_table == first[2])
    dcols, keys = table_of(m, cols)
    if any(isinstance(ev["key"], list) and len(ev["key"]) != len(keys) for ev in payload):
        return "bad_request", "key_length"
    for ev, (op, _, _) in zip(payload, decided):
        image = image_of(ev, op, keys)
        for col in dcols:
            if op == "delete" and col.pk_position is None:
                continue
            v = image.get(col.column_name)
            if v is not None and not type_ok(v, col.sql_type, col.type_kind):
                return "internal_error", "bad_value"
            if v is None and op == "upsert" and col.not_null:
                return "internal_error", "not_null"
    return "accepted", None


def admit(spark, d):
    maps, cols = configuration(spark, d)
    classes = {r.request_seq: r for r in R.classify_requests(spark, d).collect()}
    out = {}
    for r in R.read_changefeed_job(spark, d).collect():
        c = classes[r.request_seq]
        if r.mapping_id not in maps:
            out[r.request_seq] = ("unknown_mapping", "unknown_mapping")
        elif c.reason:
            out[r.request_seq] = ("bad_request", c.reason)
        elif c.kind == "resolved":
            out[r.request_seq] = ("watermark", None)
        else:
            out[r.request_seq] = judge(json.loads(r.body)["payload"], maps[r.mapping_id], cols)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_admit_batches(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = admit(spark, d)
    got = {r.request_seq: (r.outcome, r.first_error) for r in R.admit_batches(spark, d).collect()}
    assert got == want
