import duckdb
import pytest

from shadowsync.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, find_exact_duplicates


@pytest.mark.parametrize("filter_blocks", [1, 4096])
def test_groups(spark, filter_blocks):
    rows = [(1, "a", 0), (2, "a", 0), (3, None, 0), (4, "", 0), (5, "b", 0), (5, "b", 0), (None, "c", 0), (None, "c", 0), (6, "A", 0), (None, "a", 0)]
    rows += [(100 + i, "hot", 0) for i in range(50)] + [(1000 + i, f"only {i}", 0) for i in range(500)]
    found = find_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, group_size int"), filter_blocks).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found if r.doc_id not in (None, 5)}
    assert by[1] == (2, 3, False) and by[2] == (2, 3, True)
    assert by[3] == (4, 2, False) and by[4] == (4, 2, True)
    assert by[6] == (6, 1, True)
    assert all(by[100 + i] == (149, 50, i == 49) for i in range(50))
    assert all(by[1000 + i] == (1000 + i, 1, True) for i in range(500))
    assert sorted(r.kept for r in found if r.doc_id == 5) == [False, True]
    assert sorted(r.kept for r in found if r.doc_id is None) == [False, False, True]


def test_empty_table(spark):
    assert find_exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_matches_sql(spark, small_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert sorted(map(tuple, exact_duplicates(spark, small_dir).collect())) == sorted(con.sql(EXACT_DUPLICATES_SQL).fetchall())
