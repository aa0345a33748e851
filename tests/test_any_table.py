"""Verification takes its tables from the catalog, whatever they are called."""

from shadowsync.plans import verification as V
from shadowsync.sources.tables import SCHEMAS


def test_a_table_that_has_no_declared_schema(spark, tmp_path):
    columns = [("sku", "text", 1), ("weight", "float4", None), ("codes", "text[]", None)]
    catalog = [(side, "shop", "stock", "products", i, name, kind, "base", True, None, pk, None) for side in ("source", "target") for i, (name, kind, pk) in enumerate(columns, 1)]
    spark.createDataFrame(catalog, SCHEMAS["catalog_columns"]).write.parquet(f"{tmp_path}/catalog_columns.parquet")
    rows = [("shop", f"p{i}", i / 10, ["x"]) for i in range(5)]
    schema = "db_name string, sku string, weight float, codes array<string>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/src_products.parquet")
    spark.createDataFrame([("shop", "p1", 0.1, ["y"]), *rows[2:], ("shop", "p9", 0.9, None)], schema).write.parquet(f"{tmp_path}/dst_products.parquet")
    found = V.verify_databases(spark, str(tmp_path)).collect()
    assert [(r.table_name, r.table_status, r.verified, r.success, r.missing, r.mismatching, r.extraneous) for r in found] == [("products", "verified", 5, 3, 1, 1, 1)]
    kinds = {(r.schema_name, r.kind, r.key_json) for r in V.findings(spark, str(tmp_path)).collect()}
    assert kinds == {("stock", "missing_row", '{"sku":"p0"}'), ("stock", "mismatching_row", '{"sku":"p1"}'), ("stock", "mismatching_column", '{"sku":"p1"}'), ("stock", "extraneous_row", '{"sku":"p9"}')}
