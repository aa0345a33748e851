"""Collapsing against a plain-Python reading of the rules: the last admitted
event per typed destination key, by arrival."""

import json
import os

import pytest

from shadowsync.plans import replication as R
from shadowsync.sources.tables import Tables
from test_admission_rules import admit
from test_event_rules import decide, source_of


def typed_key_value(v):
    if isinstance(v, str):
        return int(v.strip())
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_collapse_changes(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    t = Tables(spark, d)
    outcome = admit(spark, d)
    maps = {}
    for m in t["mapping_tables"].collect():
        maps.setdefault(m.mapping_id, []).append(m)
    keys = {}
    for c in t["catalog_columns"].filter("side = 'target' AND pk_position IS NOT NULL").collect():
        keys.setdefault((c.database_name, c.schema_name, c.table_name), []).append((c.pk_position, c.column_name))
    want = {}
    for r in R.read_changefeed_job(spark, d).collect():
        if outcome[r.request_seq][0] != "accepted":
            continue
        payload = json.loads(r.body)["payload"]
        _, sch, tbl, _ = source_of(payload[0])
        m = next(m for m in maps[r.mapping_id] if m.source_schema == sch and m.source_table == tbl)
        names = [n for _, n in sorted(keys.get((m.dest_database, m.dest_schema, m.dest_table), []))]
        for pos, ev in enumerate(payload):
            op, _, _ = decide(ev)
            if op == "upsert":
                image = ev["after"]
            elif isinstance(ev["key"], list):
                image = dict(zip(names, ev["key"]))
            else:
                image = ev["key"]
            key_json = json.dumps({n: typed_key_value(image.get(n)) for n in names}, separators=(",", ":"))
            k = (r.mapping_id, m.dest_table, key_json)
            if k not in want or (r.request_seq, pos) > want[k][1:]:
                want[k] = (op, r.request_seq, pos)
    got = {(r.mapping_id, r.dest_table, r.key_json): (r.op, r.request_seq, r.pos)
           for r in R.collapse_changes(spark, d).collect()}
    assert got == want
