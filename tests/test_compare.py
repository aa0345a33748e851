"""Row comparison on small hand-made tables (values made up for the test)."""

from pyspark.sql import functions as F

from shadowsync.operators import compare as CMP

SCHEMA = "db_name string, id long, s string, n long"


def plans():
    return [CMP.PairPlan("db", "public", "t", ["id"],
                         [CMP.ColumnPlan("s", "text", "text"), CMP.ColumnPlan("n", "int4", "int8")])]


def status(diff):
    return {r.id: (r.status, list(r.mismatching_columns)) for r in diff.collect()}


def test_statuses_and_nulls(spark):
    src = spark.createDataFrame([("db", 1, "a", 1), ("db", 2, None, 2), ("db", 3, None, 3), ("db", 4, "x", 4),
                                 ("db", 5, "m", 5), ("other", 9, "z", 9)], SCHEMA)
    tgt = spark.createDataFrame([("db", 1, "a", 1), ("db", 2, None, 2), ("db", 3, "c", 3), ("db", 6, "e", 6),
                                 ("db", 6, "e", 6), ("db", 4, "x", 5)], SCHEMA)
    st = status(CMP.diff_rows(src, tgt, plans()))
    assert st == {1: ("success", []), 2: ("success", []), 3: ("mismatching", ["s"]), 4: ("mismatching", ["n"]),
                  5: ("missing", []), 6: ("extraneous", [])}
    swapped = status(CMP.diff_rows(tgt, src, plans()))
    assert swapped[5][0] == "extraneous" and swapped[6][0] == "missing"


def test_repair_then_clean(spark):
    src = spark.createDataFrame([("db", 1, "a", 1), ("db", 2, "b", 2), ("db", 3, "c", 3)], SCHEMA)
    tgt = spark.createDataFrame([("db", 1, "A", 1), ("db", 3, "c", 3), ("db", 4, "d", 4)], SCHEMA)
    diff = CMP.diff_rows(src, tgt, plans())
    repaired, actions = CMP.repair_target(tgt, diff, ["id"])
    acts = {r.id: (r.action, list(r.changed_columns)) for r in actions.collect()}
    assert acts == {1: ("update", ["s"]), 2: ("insert", []), 4: ("delete", [])}
    again = CMP.diff_rows(src, repaired, plans())
    assert {r.status for r in again.collect()} == {"success"}


def test_shards_sum_to_total(spark):
    df = spark.range(1, 101).select(F.lit("db").alias("db_name"), F.col("id"))
    sh = {r.shard: r.rows for r in CMP.shard_by_key(df, "id", 4).collect()}
    assert sh == {0: 24, 1: 24, 2: 24, 3: 28}
    one = spark.createDataFrame([("db", 7)], "db_name string, id long")
    assert [(r.shard, r.rows) for r in CMP.shard_by_key(one, "id", 4).collect()] == [(0, 1)]


def compare(spark, declared, rows):
    """Whether the values of each row are equal, declared as (source type, target type)."""
    (own, src_type), (other, tgt_type) = declared
    plan = [CMP.PairPlan("db", "public", "t", ["id"], [CMP.ColumnPlan("v", own, other)])]
    side = lambda i, dtype: spark.createDataFrame([("db", n, row[i]) for n, row in enumerate(rows)], f"db_name string, id long, v {dtype}")
    found = CMP.diff_rows(side(0, src_type), side(1, tgt_type), plan)
    return [r.status == "success" for r in found.orderBy("id").collect()]


def test_values_by_declared_type(spark):
    text = lambda *declared: [(d, "string") for d in declared]
    assert compare(spark, text("inet", "inet"), [("10.0.0.1", "10.0.0.1/32"), ("10.0.0.1", "10.0.0.1/24"), ("FE80::1", "fe80::1/128"), ("fe80::1/32", "fe80::1")]) == [True, False, True, False]
    assert compare(spark, text("inet", "text"), [("10.0.0.1/32", "10.0.0.1"), ("10.0.0.1", "10.0.0.2")]) == [True, False]
    assert compare(spark, text("time", "time"), [("12:30:00", "12:30:00.000"), ("12:30:00.5", "12:30:00.500000"), ("12:30:00.05", "12:30:00.5"), ("24:00:00", "00:00:00")]) == [True, True, False, False]
    assert compare(spark, text("varbit", "varbit"), [("0101", "0101"), ("0101", "101")]) == [True, False]
    assert compare(spark, text("jsonb", "json"), [('{"a":[{"b":[{"c":1e2}]}]}', '{"a": [{"b": [{"c": 100}]}]}'), ("1", "2"), ("null", None)]) == [True, False, False]
    assert compare(spark, text("jsonb", "text"), [('{"bb":1.50,"a":[[[[[1]]]]]}', '{"a": [[[[[1]]]]], "bb": 1.50}')]) == [True]
    assert compare(spark, [("float4", "float"), ("float8", "double")], [(0.1, 0.1), (0.1, 0.10000001), (None, None), (float("nan"), float("nan"))]) == [True, False, True, True]
    assert compare(spark, [("bytea", "binary")] * 2, [(b"\xff", b"\xff"), (b"\xff", b"\xfe"), (b"", None)]) == [True, False, False]
    assert compare(spark, [("text[]", "array<string>")] * 2, [(["a", "b"], ["a", "b"]), (["a", "b"], ["b", "a"]), ([None], [None]), ([], None)]) == [True, False, True, False]
    assert compare(spark, [("float4[]", "array<float>"), ("float8[]", "array<double>")], [([0.1, 2.5], [0.1, 2.5]), ([0.1], [0.2])]) == [True, False]


def test_values_that_do_not_fit_their_type(spark):
    assert compare(spark, [("int4", "string"), ("int8", "long")], [("12", 12), ("12x", 12)]) == [True, False]


def test_columns_follow_the_source_order_of_every_database(spark):
    column = lambda name: CMP.ColumnPlan(name, "text", "text")
    plans = [CMP.PairPlan("one", "public", "t", ["id"], [column("a"), column("c")]), CMP.PairPlan("two", "public", "t", ["id"], [column("b"), column("c")]),
             CMP.PairPlan("three", "public", "t", ["id"], [column("a"), column("b")])]
    rows = lambda v: spark.createDataFrame([(db, 1, v, v, v) for db in ("one", "two", "three")], "db_name string, id long, c string, b string, a string")
    found = {r.database_name: r.mismatching_columns for r in CMP.diff_rows(rows("x"), rows("y"), plans).collect()}
    assert found == {"one": ["a", "c"], "two": ["b", "c"], "three": ["a", "b"]}


def test_repair_writes_the_form_of_the_target(spark):
    # Preferences made up for the test: JSON on the source, text on the target.
    plan = [CMP.PairPlan("db", "public", "t", ["id"], [CMP.ColumnPlan("v", "jsonb", "text"), CMP.ColumnPlan("u", "uuid", "varchar")])]
    schema = "db_name string, id long, v string, u string"
    src = spark.createDataFrame([("db", 1, '{"b":1,"a":2}', "AB"), ("db", 2, "[1,2]", None)], schema)
    tgt = spark.createDataFrame([("db", 1, '{"b":1,"a":2}', "AB")], schema)
    repaired, _ = CMP.repair_target(tgt, CMP.diff_rows(src, tgt, plan), ["id"])
    assert sorted(map(tuple, repaired.collect())) == [("db", 1, '{"a": 2, "b": 1}', "ab"), ("db", 2, "[1, 2]", None)]
    assert {r.status for r in CMP.diff_rows(src, repaired, plan).collect()} == {"success"}
