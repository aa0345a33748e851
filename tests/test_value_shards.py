"""Key ranges of UUIDs and floating-point numbers against a loop over all keys."""

import os
from collections import defaultdict

import pytest

from shadowsync.operators.compare import shard_by_value
from shadowsync.plans import verification as V


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_a_loop(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    keys = defaultdict(list)
    for r in spark.read.parquet(f"{d}/src_customers.parquet").filter("external_ref IS NOT NULL").collect():
        keys[r.db_name, "uuid"].append(int(r.external_ref.replace("-", "")[:16], 16))
    for r in spark.read.parquet(f"{d}/src_orders.parquet").filter("total_cents IS NOT NULL").collect():
        keys[r.db_name, "float8"].append(float(r.total_cents))
    expected = {}
    for (db, kind), values in keys.items():
        low, high = min(values), max(values)
        step = max((high - low) // 8 if kind == "uuid" else (high - low) / 8, 1)
        lowers = [low + i * step for i in range(8 if high > low else 1)]
        for i, lower in enumerate(lowers):
            upper = lowers[i + 1] if i + 1 < len(lowers) else float("inf")
            text = f"{lower:016x}" if kind == "uuid" else ""
            bound = (None, None) if i == 0 else (f"{text[:8]}-{text[8:12]}-{text[12:]}-0000-000000000000", None) if kind == "uuid" else (None, lower)
            expected[db, kind, i] = (*bound, sum(lower <= v < upper for v in values))
    found = V.shard_uuid_and_float_keys(spark, d).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def test_equal_and_missing_keys(spark):
    rows = [("a", 2.5), ("a", 2.5), ("a", None), ("b", None)]
    found = shard_by_value(spark.createDataFrame(rows, "database_name string, value double")).collect()
    assert [tuple(r) for r in found] == [("a", 0, None, 2)]
