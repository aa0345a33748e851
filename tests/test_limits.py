"""Inputs beyond what fixed limits or number formats would allow for."""

import pytest

from shadowsync.operators.compare import incomparable_columns, shard_by_key
from shadowsync.sources.changefeed import read_changefeed

CATALOG = "side string, database_name string, schema_name string, table_name string, ordinal int, column_name string, sql_type string, type_kind string, not_null boolean, collation string, pk_position int, generated_expr string"
CONSTRAINTS = "side string, database_name string, schema_name string, table_name string, constraint_name string, kind string, columns array<string>, ref_table string, ref_columns array<string>, on_delete string, check_expr string"


def test_ids_just_below_a_bound_stay_in_their_shard(spark):
    rows = [(i, "shop") for i in (0, 9_999_999, 10_000_000, 19_999_999, 20_000_001)]
    found = shard_by_key(spark.createDataFrame(rows, "id long, db_name string"), "id", 2).orderBy("shard").collect()
    assert [r.rows for r in found] == [2, 3]


def test_first_key_follows_the_order_of_numbers(spark):
    rows = [("shop", i, f"[{i}]", "conditional_success", ["prefs"]) for i in (10, 9, 100)]
    diff = spark.createDataFrame(rows, "database_name string, id long, key_json string, status string, incomparable_columns array<string>")
    assert incomparable_columns(diff, "orders", ["id"]).first().first_key_json == "[9]"


@pytest.mark.parametrize("parts", [1, 3])
def test_feed_landed_as_a_folder_streams_whole(spark, small_dir, tmp_path, parts):
    feed = read_changefeed(spark, small_dir)
    feed.repartition(parts).write.parquet(f"{tmp_path}/feed_requests.parquet")
    query = read_changefeed(spark, str(tmp_path), streaming=True).writeStream.format("memory").queryName(f"landed{parts}").start()
    query.processAllAvailable()
    query.stop()
    assert spark.table(f"landed{parts}").count() == feed.count()
