"""Feed audits against loops over the landed requests in plain Python."""

import json
import os
import re
from collections import defaultdict
from decimal import Decimal
from math import ceil

import pytest
from shadowsync.operators import history as H
from shadowsync.plans import replication as R
from test_admission_rules import configuration, image_of, judge, table_of, type_ok
from test_event_rules import decide, source_of

WATERMARK = re.compile(r"[0-9]+\.[0-9]{1,10}")


class Feed:
    """The distinct requests of known mappings, read with the json module."""

    def __init__(self, spark, d):
        self.maps, self.cols = configuration(spark, d)
        kinds = {r.request_seq: r.kind for r in R.classify_requests(spark, d).collect()}
        requests = sorted(R.read_changefeed_job(spark, d).collect(), key=lambda r: r.request_seq)
        self.requests = [r for r in requests if r.mapping_id in self.maps]
        self.payloads = {r.request_seq: json.loads(r.body)["payload"] for r in self.requests if kinds[r.request_seq] == "row_batch"}
        self.resolved = {r.request_seq: json.loads(r.body)["resolved"].strip() for r in self.requests if kinds[r.request_seq] == "resolved"}
        self.mapping = {r.request_seq: r.mapping_id for r in self.requests}
        self.accepted = {s for s, p in self.payloads.items() if judge(p, self.maps[self.mapping[s]], self.cols)[0] == "accepted"}

    def watermark(self, seq):
        text = self.resolved.get(seq, "")
        return Decimal(text) if WATERMARK.fullmatch(text) else None

    def hlcs(self, seq):
        decided = [decide(ev) for ev in self.payloads.get(seq, [])]
        return [hlc for _, error, hlc in decided if error is None and hlc is not None]

    def target(self, seq, ev):
        """The mapping row that an event goes to."""
        db, schema, table, _ = source_of(ev)
        rows = self.maps[self.mapping[seq]]
        if db == min(m.source_database for m in rows):
            return next((m for m in rows if (m.source_schema, m.source_table) == (schema, table)), None)

    def key(self, seq, ev, op):
        """(mapping, destination table, key values), or None if the key is not complete."""
        m = self.target(seq, ev)
        if m is None:
            return None
        dcols, keys = table_of(m, self.cols)
        if isinstance(ev["key"], list) and len(ev["key"]) != len(keys) and op == "delete":
            return None
        image, types = image_of(ev, op, keys), {c.column_name: c for c in dcols}
        values = [image.get(k) for k in keys]
        if not keys or any(v is None or not type_ok(v, types[k].sql_type, types[k].type_kind) for k, v in zip(keys, values)):
            return None
        return m.mapping_id, m.dest_table, tuple(int(v) for v in values)

    def last_admitted(self):
        last = {}
        for seq in sorted(self.accepted):
            for pos, ev in enumerate(self.payloads[seq]):
                op = decide(ev)[0]
                last[self.key(seq, ev, op)] = (seq, pos, op)
        return last

    def lost(self):
        last, lost = self.last_admitted(), defaultdict(list)
        for seq in sorted(self.payloads.keys() - self.accepted):
            for pos, ev in enumerate(self.payloads[seq]):
                op, error, _ = decide(ev)
                key = None if error else self.key(seq, ev, op)
                if key and (key not in last or last[key][:2] < (seq, pos)):
                    lost[key].append((seq, pos, op))
        return lost


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def feed(spark, d):
    return Feed(spark, d)


def key_of(r):
    return r.mapping_id, r.dest_table, tuple(json.loads(r.key_json).values())


def test_history_of_a_hot_row(spark):
    rows = [("m", "t", "k", Decimal(i), "delete" if i % 7 == 0 else "upsert", str(i)) for i in range(200)]
    timed = spark.createDataFrame(rows, "mapping_id string, dest_table string, key_json string, hlc decimal(38,10), op string, row_json string")
    found = {int(r.valid_from): r.valid_to for r in H.row_versions(timed, rows_at_once=15).collect()}
    assert found == {i: i + 1 if i < 199 else None for i in range(200) if i % 7}


def admitted(feed):
    """All admitted changes by key: (request_seq, pos, op, commit time, row image)."""
    found = defaultdict(list)
    for seq in sorted(feed.accepted):
        for pos, ev in enumerate(feed.payloads[seq]):
            op, _, hlc = decide(ev)
            keyless = feed.mapping[seq], feed.target(seq, ev).dest_table, ()
            found[feed.key(seq, ev, op) or keyless].append((seq, pos, op, hlc, ev.get("after") if op == "upsert" else None))
    return found


def test_last_changes_by_arrival_and_by_commit_time(spark, d, feed):
    by_arrival, by_time, rolled_back = {}, {}, {}
    for key, changes in admitted(feed).items():
        last = max(changes, key=lambda c: c[:2])
        by_arrival[key] = (last[2], *last[:2])
        timed = [c for c in changes if c[3] is not None]
        if timed:
            latest = max(timed, key=lambda c: (c[3], *c[:2]))
            by_time[key] = (latest[2], latest[3], *latest[:2])
            if len(timed) == len(changes) and (last[2], last[4]) != (latest[2], latest[4]):
                rolled_back[key] = (*last[:2], *latest[:2], last[3], latest[3])
    for job, expected in ((R.collapse_changes, by_arrival), (R.collapse_changes_by_hlc, by_time), (R.stale_replays, rolled_back)):
        found = job(spark, d).collect()
        assert {key_of(r): tuple(r)[3:] for r in found} == expected and len(found) == len(expected) > 0, job.__name__
