"""Table selection by shell patterns, against Python's own matching."""

from fnmatch import fnmatchcase

import pytest

from shadowsync.operators.catalog import select_tables_glob

NAMES = ["orders", "order_items", "order", "a.b", "a+b", "[x", "x]", "ab", "a^b", "tmp_1", "tmp_12", "", "a\\b", "a$b"]


@pytest.mark.parametrize("glob", ["order?", "order*", "*", "[a-o]*", "[!a-o]*", "a.b", "a[+.]b", "[x", "tmp_[0-9]", "*_*2", "a*b*", "a\\b", "?", "a[^]b", "*$*"])
def test_same_as_shell_patterns(spark, glob):
    tables = spark.createDataFrame([("db", "public", name) for name in NAMES], "database_name string, schema_name string, table_name string")
    found = [r.table_name for r in select_tables_glob(tables, [{"table": glob}]).collect()]
    assert sorted(found) == sorted(name for name in NAMES if fnmatchcase(name, glob))
