"""Queries against their SQL statements, run by DuckDB over the same tables."""

import glob
import os

import duckdb
import pytest

from shadowsync.plans import replication as R
from shadowsync.plans import verification as V

CASES = [
    (R.read_changefeed_job, R.READ_CHANGEFEED_SQL),
    (R.audit_redeliveries, R.AUDIT_REDELIVERIES_SQL),
    (V.diff_table_lists, V.DIFF_TABLE_LISTS_SQL),
    (V.scan_key_range, V.SCAN_KEY_RANGE_SQL),
    (V.lookup_keys, V.LOOKUP_KEYS_SQL),
    (V.shard_by_key, V.SHARD_BY_KEY_SQL),
    (V.diff_rows, V.DIFF_ROWS_SQL),
    (V.extraneous_rows, V.EXTRANEOUS_ROWS_SQL),
    (V.missing_rows, V.MISSING_ROWS_SQL),
    (V.select_tables, V.SELECT_TABLES_SQL),
    (V.select_tables_glob, V.SELECT_TABLES_GLOB_SQL),
    (V.summarize_verify_logs, V.SUMMARIZE_VERIFY_LOGS_SQL),
    (R.validate_mappings, R.VALIDATE_MAPPINGS_SQL),
    (R.received_watermarks, R.RECEIVED_WATERMARKS_SQL),
    (V.diff_columns, V.DIFF_COLUMNS_SQL),
    (V.check_verifiable, V.CHECK_VERIFIABLE_SQL),
    (V.verify_schemas_only, V.VERIFY_SCHEMAS_ONLY_SQL),
    (V.mismatched_cells, V.MISMATCHED_CELLS_SQL),
    (V.summarize_diff_by_shard, V.SUMMARIZE_DIFF_BY_SHARD_SQL),
    (R.classify_requests, R.CLASSIFY_REQUESTS_SQL),
    (R.profile_feed, R.PROFILE_FEED_SQL),
]


# Twins whose SQL spells out which columns the regular catalog compares; the
# odd copy of the catalog changes that plan.
CATALOG_BOUND = {V.diff_rows, V.missing_rows, V.extraneous_rows, V.mismatched_cells, V.summarize_diff_by_shard}


def norm(v):
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, query, sql, scale):
    if scale == "odd" and query in CATALOG_BOUND:
        pytest.skip("the SQL states the regular catalog's comparison plan")
    d = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(d, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    order = lambda row: tuple((v is None, str(v)) for v in row)
    expected = sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=order)
    got = sorted((tuple(norm(v) for v in r) for r in query(spark, d).collect()), key=order)
    assert got == expected
