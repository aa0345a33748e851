"""Declared schemas of the migration tables and a reader that enforces them.

Nothing is inferred from the data: every table is read with its declared
schema, so a drifted file fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("prefs", T.StringType()),
    T.StructField("external_ref", T.StringType()),
])

_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("paid_at", T.TimestampType()),
    T.StructField("total_cents", T.LongType()),
    T.StructField("shipping_country", T.StringType()),
])

_ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price_cents", T.LongType()),
    T.StructField("discount_cents", T.LongType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("mapping_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "feed_requests": REQUESTS_SCHEMA,
    "src_customers": _CUSTOMERS,
    "dst_customers": _CUSTOMERS,
    "src_orders": _ORDERS,
    "dst_orders": _ORDERS,
    "src_order_items": _ORDER_ITEMS,
    "dst_order_items": _ORDER_ITEMS,
    "mapping_tables": T.StructType([
        T.StructField("mapping_id", T.StringType()),
        T.StructField("source_database", T.StringType()),
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("dest_database", T.StringType()),
        T.StructField("dest_schema", T.StringType()),
        T.StructField("dest_table", T.StringType()),
        T.StructField("table_order", T.IntegerType()),
    ]),
    "catalog_columns": T.StructType([
        T.StructField("side", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("sql_type", T.StringType()),
        T.StructField("type_kind", T.StringType()),
        T.StructField("not_null", T.BooleanType()),
        T.StructField("collation", T.StringType()),
        T.StructField("pk_position", T.IntegerType()),
        T.StructField("generated_expr", T.StringType()),
    ]),
    "catalog_constraints": T.StructType([
        T.StructField("side", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("constraint_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("ref_table", T.StringType()),
        T.StructField("ref_columns", T.ArrayType(T.StringType())),
        T.StructField("on_delete", T.StringType()),
        T.StructField("check_expr", T.StringType()),
    ]),
    "verify_logs": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

# Logical table name -> (source file, target file) of the exported snapshots.
SNAPSHOTS = {
    "customers": ("src_customers", "dst_customers"),
    "orders": ("src_orders", "dst_orders"),
    "order_items": ("src_order_items", "dst_order_items"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def accept_repeated_names(spark: SparkSession) -> None:
    """JSON objects may repeat a member name; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` under its declared schema.  Tables without one, which only
    verification reads, have the columns of their files."""
    accept_repeated_names(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder, each read once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
