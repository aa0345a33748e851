"""Shapes of physical plans that matter at scale."""

import contextlib
import io
import os

import pytest

from shadowsync.operators import apply as A
from shadowsync.plans import replication as R
from shadowsync.plans import verification as V


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_row_diff_is_one_exchange_per_side(spark, tables_dir):
    p = plan(V.diff_rows(spark, tables_dir))
    assert "SortMergeJoin FullOuter" in p or "FullOuter" in p
    assert p.count("Arguments: hashpartitioning(") == 2
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scan_prunes_and_pushes(spark, tables_dir):
    p = plan(V.scan_table(spark, tables_dir))
    assert "EqualTo(db_name,store_dogwood)" in p
    assert "total_cents" not in p.split("ReadSchema:")[1].splitlines()[0]


def test_collapse_combines_before_shuffle(spark, tables_dir):
    ch = R.feed_changes(spark, tables_dir).select(*A.KEY, "request_seq", "pos", "op")
    p = plan(A.collapse_changes(ch))
    agg_lines = [line for line in p.splitlines() if "Aggregate" in line and "(" in line]
    assert any("partial" in line.lower() for line in p.splitlines() if "Aggregate" in line) or len(agg_lines) >= 2
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_decode_needs_no_shuffle_beyond_dedupe(spark, tables_dir):
    from shadowsync.operators import feed as FD
    from shadowsync.sources.changefeed import read_changefeed
    from shadowsync.sources.tables import Tables
    spark.catalog.clearCache()
    t = Tables(spark, tables_dir)
    dec = FD.decode(read_changefeed(spark, tables_dir), t["mapping_tables"], t["catalog_columns"])
    p = plan(FD.admit_batches(dec))
    # the requests move only by request_seq (copies dropped, then spread); the other
    # exchanges build the (broadcast) configuration from the catalog
    args = [line for line in p.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    on_requests = [a for a in args if a.startswith("Arguments: hashpartitioning(request_seq")]
    assert 1 <= len(on_requests) <= 2
    config_cols = ("mapping_id", "database_name", "dest_database")
    assert all(any(c in a for c in config_cols) for a in args if a not in on_requests)
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
