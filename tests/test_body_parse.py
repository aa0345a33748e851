"""Body validity against a strict JSON parser, on every landed body."""

import json
import os

import pytest

from shadowsync.plans import replication as R


def strict(body):
    def reject(token):
        raise ValueError(token)
    try:
        return json.loads(body, parse_constant=reject)
    except ValueError:
        return ValueError


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invalid_and_non_object_bodies(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = {}
    for r in R.read_changefeed_job(spark, d).select("request_seq", "body").collect():
        v = strict(r.body)
        if v is ValueError:
            want[r.request_seq] = "invalid_json"
        elif not isinstance(v, dict):
            want[r.request_seq] = "not_object"
    got = {r.request_seq: r.reason for r in R.classify_requests(spark, d).collect()
           if r.reason in ("invalid_json", "not_object")}
    assert got == want


def test_a_repeated_member_name_is_valid(spark, small_dir, tmp_path):
    # Made up for the test: a watermark whose first value is replaced by its second.
    for name in ("mapping_tables", "catalog_columns"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    body = '{"resolved": "1.0000000000", "resolved": "2.0000000000"}'
    feed = spark.read.parquet(f"{small_dir}/feed_requests.parquet")
    row = spark.createDataFrame([(1, "m", None, body)], "request_seq long, mapping_id string, received_at timestamp, body string")
    row.select(*feed.columns).write.parquet(f"{tmp_path}/feed_requests.parquet")
    found = R.classify_requests(spark, str(tmp_path)).first()
    assert (found.kind, found.reason) == ("resolved", None)
    assert found.resolved == "2.0000000000"
