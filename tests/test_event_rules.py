"""Event decoding against a plain-Python reading of the same rules, on every
event of the landed feed."""

import json
import os
import re
from decimal import Decimal, localcontext

import pytest

from shadowsync.plans import replication as R


def strip(s):
    return s.strip()


def unquote(name):
    if len(name) >= 2 and name.startswith('"') and name.endswith('"'):
        return name[1:-1].replace('""', '"')
    return name


def source_of(ev):
    """(database, schema, table, error) of an object event."""
    if "source" in ev:
        src = ev["source"]
        if not isinstance(src, dict):
            return None, None, None, "bad_source"
        vals = []
        for f in ("database_name", "schema_name", "table_name"):
            v = src.get(f)
            if not isinstance(v, str) or not strip(v):
                return None, None, None, "bad_source"
            vals.append(strip(v))
        return vals[0], unquote(vals[1]), unquote(vals[2]), None
    topic = ev.get("topic")
    if not isinstance(topic, str) or not strip(topic):
        return None, None, None, "no_source"
    parts = strip(topic).split(".", 2)
    if len(parts) < 3 or any(p == "" for p in parts):
        return None, None, None, "bad_topic"
    return strip(parts[0]), unquote(strip(parts[1])), unquote(strip(parts[2])), None


def decide(ev):
    """(op, error, hlc) of one payload element."""
    if not isinstance(ev, dict):
        return None, "not_object", None
    hlc = None
    src = ev.get("source")
    if isinstance(src, dict) and isinstance(src.get("ts_hlc"), str) and re.fullmatch(r"[0-9]+\.[0-9]+", src["ts_hlc"]):
        with localcontext() as ctx:
            ctx.prec = 60
            hlc = Decimal(src["ts_hlc"]).quantize(Decimal("1.0000000000"))
    _, _, _, err = source_of(ev)
    if err:
        return None, err, hlc
    op = ev.get("op")
    if isinstance(op, str) and strip(op):
        o = strip(op)
        kind = "upsert" if o in ("c", "u", "r") else "delete" if o == "d" else None
        if kind is None:
            return None, "bad_op", hlc
    elif "after" not in ev:
        return None, "no_op", hlc
    elif ev["after"] is None:
        kind = "delete"
    elif isinstance(ev["after"], dict):
        kind = "upsert"
    else:
        return None, "bad_after", hlc
    if "key" not in ev:
        return None, "no_key", hlc
    if not isinstance(ev["key"], (dict, list)):
        return None, "bad_key", hlc
    if kind == "upsert":
        if "after" not in ev:
            return None, "no_after", hlc
        if not isinstance(ev["after"], dict):
            return None, "bad_after", hlc
    return kind, None, hlc


def batches(spark, d):
    out = {}
    for r in R.classify_requests(spark, d).filter("kind = 'row_batch'").select("request_seq").collect():
        out[r.request_seq] = None
    bodies = {r.request_seq: r.body for r in R.read_changefeed_job(spark, d).collect() if r.request_seq in out}
    return {k: json.loads(v)["payload"] for k, v in bodies.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decode_events(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = {}
    for seq, payload in batches(spark, d).items():
        for pos, ev in enumerate(payload):
            want[(seq, pos)] = decide(ev)
    got = {(r.request_seq, r.pos): (r.op, r.error, r.hlc) for r in R.decode_events(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_resolve_source(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = {}
    for seq, payload in batches(spark, d).items():
        for pos, ev in enumerate(payload):
            if isinstance(ev, dict):
                want[(seq, pos)] = source_of(ev)
    got = {(r.request_seq, r.pos): (r.database_name, r.schema_name, r.table_name, r.error)
           for r in R.resolve_source(spark, d).collect()}
    assert got == want
