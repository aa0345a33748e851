"""Verification jobs: compare the source and target copies of every database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel

from ..functions.json_text import canonical_json_column
from ..operators import catalog as CAT
from ..operators import compare as CMP
from ..sources.scans import lookup_keys as _lookup_keys
from ..sources.scans import scan_key_range as _scan_key_range
from ..sources.tables import SNAPSHOTS, Tables
from .replication import run_folder

# The logical tables of the shop and the Spark type of each stored column.
TABLE_TYPES = {
    "customers": {"email": "string", "full_name": "string", "region": "string", "status": "string",
                  "created_at": "timestamp", "prefs": "string", "external_ref": "string"},
    "orders": {"customer_id": "bigint", "order_number": "string", "status": "string",
               "created_at": "timestamp", "paid_at": "timestamp", "total_cents": "bigint",
               "shipping_country": "string"},
    "order_items": {"product_id": "bigint", "quantity": "int", "unit_price_cents": "bigint",
                    "discount_cents": "bigint"},
}

# Selection parameters of the regex and glob selection jobs.
REGEX_SELECTION = dict(include_schema=".*", include_table="order|cust",
                       exclude_schema="pub", exclude_table="items$")
GLOB_SELECTORS = [{"database": "store_[a-d]*", "schema": None, "table": "order?"}]


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["catalog_columns"]


def common_tables(catalog: DataFrame) -> DataFrame:
    return CAT.diff_table_lists(catalog).filter(F.col("status") == "common")


def snapshot_names(table: str) -> tuple[str, str]:
    """Exported copies of a table on the source and on the target."""
    return SNAPSHOTS.get(table, (f"src_{table}", f"dst_{table}"))


def table_diff(spark: SparkSession, tables_dir: str, table: str, tables: DataFrame | None = None,
               all_plans: list[CMP.PairPlan] | None = None) -> tuple[DataFrame | None, list[CMP.PairPlan]]:
    """Row diff of one logical table over every verifiable database pair."""
    t = Tables(spark, tables_dir)
    if all_plans is None:
        all_plans = CMP.plan_pairs(t["catalog_columns"], tables)
    plans = [p for p in all_plans if p.table_name == table]
    if not plans:
        return None, []
    src_name, dst_name = snapshot_names(table)
    return CMP.diff_rows(t[src_name], t[dst_name], plans), plans


# ------------------------------------------------------------------ catalogs

def diff_table_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.diff_table_lists(_catalog(spark, tables_dir)).select(
        "database_name", "schema_name", "table_name", "source_name", "target_name", "status")


def select_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.select_tables(common_tables(_catalog(spark, tables_dir)), **REGEX_SELECTION).select(
        "database_name", "schema_name", "table_name")


def select_tables_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.select_tables_glob(common_tables(_catalog(spark, tables_dir)), GLOB_SELECTORS).select(
        "database_name", "schema_name", "table_name")


def diff_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.diff_columns(_catalog(spark, tables_dir)).select(
        "database_name", "table_name", "column_name", "finding")


def check_verifiable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.check_verifiable(_catalog(spark, tables_dir)).select(
        "database_name", "table_name", "verifiable", "reason", "key_columns")


def verify_schemas_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    tl = CAT.diff_table_lists(cat)
    per_db = tl.groupBy("database_name").agg(
        F.count_if(F.col("status") == "common").alias("tables_common"),
        F.count_if(F.col("status") == "missing").alias("tables_missing"),
        F.count_if(F.col("status") == "extraneous").alias("tables_extraneous"))
    dc = CAT.diff_columns(cat).groupBy("database_name").agg(F.count(F.lit(1)).alias("_dc"))
    cv = CAT.check_verifiable(cat).groupBy("database_name").agg(
        F.count_if(~F.col("verifiable")).alias("_rejected"),
        F.count_if(F.col("verifiable")).alias("tables_verifiable"))
    out = per_db.join(dc, "database_name", "left").join(cv, "database_name", "left")
    findings = F.coalesce("_dc", F.lit(0)) + F.coalesce("_rejected", F.lit(0))
    return out.select("database_name", "tables_common", "tables_missing", "tables_extraneous",
                      findings.cast("bigint").alias("definition_findings"),
                      F.coalesce("tables_verifiable", F.lit(0)).cast("bigint").alias("tables_verifiable"),
                      ((F.col("tables_missing") == 0) & (F.col("tables_extraneous") == 0) & (findings == 0))
                      .alias("passed"))


# ------------------------------------------------------------------ scans

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source side of the store_dogwood orders pair: key, then compared columns."""
    t = Tables(spark, tables_dir)
    plan = next(p for p in CMP.plan_pairs(t["catalog_columns"])
                if p.database_name == "store_dogwood" and p.table_name == "orders")
    from ..sources.scans import scan_table as _scan
    return _scan(t["src_orders"].filter(F.col("db_name") == plan.database_name), plan)


def scan_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    df = t["src_orders"].filter(F.col("db_name") == "store_alder")
    return _scan_key_range(df, ["id"], start=[800000000000000000], end=[800000000000500000],
                           after=[800000000000001000], limit=500)


def lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    keys = t["dst_order_items"].filter(F.col("db_name") == "store_fir").select("order_id", "line_no")
    return _lookup_keys(t["src_order_items"], keys, ["order_id", "line_no"])


def shard_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CMP.shard_by_key(Tables(spark, tables_dir)["src_orders"], "id", 8)


def shard_uuid_and_float_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight key ranges per database for a key of UUIDs and one of floating-point numbers."""
    t = Tables(spark, tables_dir)
    database = F.col("db_name").alias("database_name")
    uuids = CMP.shard_by_value(t["src_customers"].select(database, CMP.uuid_number(F.col("external_ref")).alias("value")))
    floats = CMP.shard_by_value(t["src_orders"].select(database, F.col("total_cents").cast("double").alias("value")))
    row = lambda kind, uuid, number: ("database_name", F.lit(kind).alias("key_type"), "shard", uuid.alias("lower_uuid"), number.alias("lower_number"), "rows")
    return (uuids.select(*row("uuid", CMP.number_uuid(F.col("lower")), F.lit(None).cast("double")))
            .unionByName(floats.select(*row("float8", F.lit(None).cast("string"), F.col("lower")))))


def export_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..sources.export import export_json_rows as _export
    from ..sources.export import write_json_lines
    t = Tables(spark, tables_dir)
    cols = ["id", "db_name", "customer_id", "order_number", "status", "created_at", "paid_at",
            "total_cents", "shipping_country"]
    parts = []
    folder = run_folder(spark, "export_json_rows")
    for side, name in (("source", "src_orders"), ("target", "dst_orders")):
        rows = _export(t[name], cols).select(F.lit(side).alias("side"), "id", "json")
        write_json_lines(rows, f"{folder}/{side}")
        parts.append(rows)
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------ value forms

def _typed_side(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    """Customers of one side with JSON and UUID columns canonical by the
    side's declared types (per database)."""
    t = Tables(spark, tables_dir)
    cat = t["catalog_columns"].filter((F.col("side") == side) & (F.lower("table_name") == "customers")
                                      & F.col("column_name").isin("prefs", "external_ref"))
    types = {(r.database_name, r.column_name): r.sql_type.lower() for r in cat.collect()}
    df = t["src_customers" if side == "source" else "dst_customers"]
    out = {}
    for col in ("prefs", "external_ref"):
        expr = None
        for (db, c), ty in types.items():
            if c != col:
                continue
            if ty in CMP.JSON_TYPES:
                v = canonical_json_column(col)
            elif ty == "uuid":
                v = F.lower(col)
            else:
                v = F.col(col)
            expr = F.when(F.col("db_name") == db, v) if expr is None else expr.when(F.col("db_name") == db, v)
        out[col] = (expr.otherwise(F.col(col)) if expr is not None else F.col(col)).alias(col)
    return df.select(F.lit(side).alias("side"), F.col("db_name").alias("database_name"), "id",
                     out["prefs"], out["external_ref"])


def canonicalize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed_side(spark, tables_dir, "source").unionByName(_typed_side(spark, tables_dir, "target"))


def align_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    plan = next(p for p in CMP.plan_pairs(t["catalog_columns"])
                if p.database_name == "store_fir" and p.table_name == "customers")
    cols = {c.name: c for c in plan.columns if c.name in ("prefs", "external_ref")}
    out = []
    for side, name, own in (("source", "src_customers", 0), ("target", "dst_customers", 1)):
        df = t[name].filter(F.col("db_name") == "store_fir")
        out.append(df.select(F.lit(side).alias("side"), "id",
                             *[CMP.comparable_form(F.col(c), cols[c].types[own], cols[c].types[1 - own]).cast("string").alias(c)
                               for c in ("prefs", "external_ref")]))
    return out[0].unionByName(out[1])


# ------------------------------------------------------------------ row diffs

def diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = table_diff(spark, tables_dir, "orders")
    return d.select("database_name", "id", "status", "mismatching_columns")


def diff_rows_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = table_diff(spark, tables_dir, "order_items")
    return d.select("database_name", "order_id", F.col("line_no").cast("int").alias("line_no"),
                    "status", "mismatching_columns")


def diff_rows_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = table_diff(spark, tables_dir, "customers")
    return d.select("database_name", "id", "status", "mismatching_columns")


def missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = table_diff(spark, tables_dir, "orders")
    m = CMP.missing_rows(d, ["id"])
    cols = TABLE_TYPES["orders"]
    return m.select("database_name", "id", *[(F.col(c) if c in m.columns else F.lit(None)).cast(t).alias(c)
                                             for c, t in cols.items()])


def extraneous_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = table_diff(spark, tables_dir, "orders")
    return CMP.extraneous_rows(d, ["id"])


def mismatched_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, plans = table_diff(spark, tables_dir, "orders")
    names = {c.name for p in plans for c in p.columns}
    types = {c: t for c, t in TABLE_TYPES["orders"].items() if c in names}
    return CMP.mismatched_cells(d, ["id"], types)


def all_diffs(spark: SparkSession, tables_dir: str, tables: DataFrame | None = None
              ) -> list[tuple[str, DataFrame, list[CMP.PairPlan]]]:
    out = []
    all_plans = CMP.plan_pairs(Tables(spark, tables_dir)["catalog_columns"], tables)
    for table in dict.fromkeys(p.table_name for p in all_plans):
        d, plans = table_diff(spark, tables_dir, table, tables, all_plans)
        if d is not None:
            # A job reads each diff for its summary and its findings: keep it.
            out.append((table, d.persist(StorageLevel.MEMORY_AND_DISK), plans))
    return out


def incomparable_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [CMP.incomparable_columns(d, table, list(plans[0].key)) for table, d, plans in all_diffs(spark, tables_dir)]
    return reduce(DataFrame.unionByName, parts)


def summarize_diff(spark: SparkSession, tables_dir: str, tables: DataFrame | None = None) -> DataFrame:
    parts = [CMP.summarize(d.withColumn("table_name", F.lit(table)), ["database_name", "table_name"])
             for table, d, _ in all_diffs(spark, tables_dir, tables)]
    return (reduce(DataFrame.unionByName, parts)
            .select("database_name", "table_name", "verified", "success", "conditional_success", "missing",
                    "mismatching", "column_mismatch", "extraneous", F.lit(0).cast("bigint").alias("live_retry")))


def summarize_diff_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = table_diff(spark, tables_dir, "orders")
    return CMP.summarize_by_shard(d, Tables(spark, tables_dir)["src_orders"], "id", 8)


# ------------------------------------------------------------------ findings and verdicts

_FINDING_COLS = ["database_name", "schema_name", "table_name", "kind", "key_json", "column_name", "reason",
                 "mismatching_columns", "source_values", "destination_values", "message"]


def _values_map(struct_col: str, names: list[str], types: dict[str, str]) -> F.Column:
    if not names:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                             F.array(*[CMP.value_text(F.col(f"{struct_col}.{n}"), types.get(n, "string"))
                                       for n in names]))


def findings(spark: SparkSession, tables_dir: str, tables: DataFrame | None = None) -> DataFrame:
    """Every verification difference in one schema."""
    cat = _catalog(spark, tables_dir)
    tl = CAT.diff_table_lists(cat)
    if tables is not None:
        tl = tl.join(tables.select(*CAT.PAIR_KEY), CAT.PAIR_KEY, "left_semi")
    null_s = F.lit(None).cast("string")
    empty_map = F.lit(None).cast("map<string,string>")
    table_level = tl.filter(F.col("status") != "common").select(
        "database_name", "schema_name", "table_name",
        F.when(F.col("status") == "missing", "missing_table").otherwise("extraneous_table").alias("kind"),
        null_s.alias("key_json"), null_s.alias("column_name"), null_s.alias("reason"),
        F.lit(None).cast("array<string>").alias("mismatching_columns"), empty_map.alias("source_values"),
        empty_map.alias("destination_values"),
        F.concat(F.lit("table "), F.col("table_name"), F.lit(" is "), F.col("status"), F.lit(" on the target"))
        .alias("message"))
    common = tl.filter(F.col("status") == "common")
    dc = CAT.diff_columns(cat, common).select(
        "database_name", "schema_name", "table_name", F.lit("mismatching_table_definition").alias("kind"),
        null_s.alias("key_json"), "column_name", F.col("finding").alias("reason"),
        F.lit(None).cast("array<string>").alias("mismatching_columns"), empty_map.alias("source_values"),
        empty_map.alias("destination_values"),
        F.concat(F.lit("column "), F.col("column_name"), F.lit(": "), F.col("finding")).alias("message"))
    cv = CAT.check_verifiable(cat, common).filter(~F.col("verifiable")).select(
        "database_name", "schema_name", "table_name", F.lit("mismatching_table_definition").alias("kind"),
        null_s.alias("key_json"), null_s.alias("column_name"), "reason",
        F.lit(None).cast("array<string>").alias("mismatching_columns"), empty_map.alias("source_values"),
        empty_map.alias("destination_values"),
        F.concat(F.lit("rows not compared: "), F.col("reason")).alias("message"))
    parts = [table_level, dc, cv]
    for table, d, plans in all_diffs(spark, tables_dir, common if tables is not None else None):
        types = {f.name: f.dataType.simpleString() for f in d.schema["src"].dataType.fields} if plans[0].columns else {}
        names = list(types)
        bad = d.filter(F.col("status").isin("missing", "extraneous", "mismatching"))
        kind = (F.when(F.col("status") == "missing", "missing_row")
                .when(F.col("status") == "extraneous", "extraneous_row").otherwise("mismatching_row"))
        rows = bad.select(
            "database_name", F.lit(plans[0].schema_name).alias("schema_name"), F.lit(table).alias("table_name"),
            kind.alias("kind"), "key_json", null_s.alias("column_name"), null_s.alias("reason"),
            F.when(F.col("status") == "mismatching", F.col("mismatching_columns")).alias("mismatching_columns"),
            F.when(F.col("src").isNotNull(), _values_map("src", names, types)).alias("source_values"),
            F.when(F.col("tgt").isNotNull(), _values_map("tgt", names, types)).alias("destination_values"),
            F.concat(F.lit("row "), F.col("status")).alias("message"))
        cells = bad.filter(F.col("status") == "mismatching").select(
            "database_name", F.lit(plans[0].schema_name).alias("schema_name"), F.lit(table).alias("table_name"),
            F.lit("mismatching_column").alias("kind"), "key_json",
            F.explode("mismatching_columns").alias("column_name"), null_s.alias("reason"),
            F.lit(None).cast("array<string>").alias("mismatching_columns"),
            _values_map("src", names, types).alias("source_values"),
            _values_map("tgt", names, types).alias("destination_values"),
            F.lit("column value differs").alias("message"))
        parts += [rows, cells]
    return reduce(DataFrame.unionByName, [p.select(*_FINDING_COLS) for p in parts])


def render_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = findings(spark, tables_dir)
    f.write.parquet(f"{run_folder(spark, 'render_findings')}/findings")
    return f


def verify_tables(spark: SparkSession, tables_dir: str, tables: DataFrame | None = None) -> DataFrame:
    """Per database and table: status, definition findings and row counts."""
    cat = _catalog(spark, tables_dir)
    tl = CAT.diff_table_lists(cat)
    if tables is not None:
        tl = tl.join(tables.select(*CAT.PAIR_KEY), CAT.PAIR_KEY, "left_semi")
    common = tl.filter(F.col("status") == "common")
    dc = (CAT.diff_columns(cat, common).groupBy("database_name", "table_name")
          .agg(F.count(F.lit(1)).alias("definition_findings")))
    cv = CAT.check_verifiable(cat, common).select("database_name", "table_name", "verifiable")
    sm = summarize_diff(spark, tables_dir, common if tables is not None else None)
    status = (F.when(F.col("status") != "common", F.col("status"))
              .when(F.col("verifiable"), "verified").otherwise("not_verifiable"))
    j = (tl.join(dc, ["database_name", "table_name"], "left").join(cv, ["database_name", "table_name"], "left")
         .join(sm, ["database_name", "table_name"], "left"))
    counts = ["verified", "success", "conditional_success", "missing", "mismatching", "extraneous"]
    v = status == "verified"
    return j.select("database_name", "table_name", status.alias("table_status"),
                    F.coalesce("definition_findings", F.lit(0)).cast("bigint").alias("definition_findings"),
                    *[F.when(v, F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in counts])


def verify_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = verify_tables(spark, tables_dir)
    folder = run_folder(spark, "verify_databases")
    findings(spark, tables_dir).write.parquet(f"{folder}/findings")
    out.write.parquet(f"{folder}/summary")
    summary = spark.read.parquet(f"{folder}/summary")
    verdict(summary, spark.read.parquet(f"{folder}/findings")).write.parquet(f"{folder}/verdict")
    return summary


def verification_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verdict(verify_tables(spark, tables_dir), findings(spark, tables_dir))


def verdict(vt: DataFrame, f: DataFrame) -> DataFrame:
    """Pass or fail for each database and for the whole run, from its table summary and findings."""
    rows = vt.groupBy("database_name").agg(
        F.sum(F.when(F.col("table_status") == "verified", F.col("verified"))).alias("rows_checked"))
    fd = f.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct(F.lower("table_name")).alias("tables_with_differences"))
    j = rows.join(fd, "database_name", "left")
    passed = F.coalesce(F.col("findings"), F.lit(0)) == 0
    return (j.select("database_name", F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
                     F.coalesce("tables_with_differences", F.lit(0)).cast("bigint").alias("tables_with_differences"),
                     F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"), passed.alias("passed"))
            .withColumn("run_passed", F.min(F.col("passed").cast("int")).over(Window.partitionBy()) == 1))


def verify_selected_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    selected = CAT.select_tables_glob(common_tables(cat), GLOB_SELECTORS)
    vt = verify_tables(spark, tables_dir, selected)
    out = vt.filter(F.col("table_status") == "verified").unionByName(
        vt.filter(F.col("table_status") != "verified"))
    passed = ((F.col("table_status") == "verified") & (F.col("definition_findings") == 0)
              & (F.col("missing") == 0) & (F.col("mismatching") == 0) & (F.col("extraneous") == 0))
    result = out.select("database_name", "table_name", "table_status", "verified", "success", "missing",
                        "mismatching", "extraneous", F.coalesce(passed, F.lit(False)).alias("passed"))
    folder = run_folder(spark, "verify_selected_databases")
    findings(spark, tables_dir, selected).write.parquet(f"{folder}/findings")
    result.write.parquet(f"{folder}/verdict")
    return spark.read.parquet(f"{folder}/verdict")


# ------------------------------------------------------------------ repair

def repair_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    d, _ = table_diff(spark, tables_dir, "orders")
    repaired, actions = CMP.repair_target(t["dst_orders"], d, ["id"])
    folder = run_folder(spark, "repair_target")
    repaired.write.parquet(f"{folder}/dst_orders")
    actions.write.parquet(f"{folder}/actions")
    done = spark.read.parquet(f"{folder}/actions")
    done.groupBy("database_name", "action").agg(F.count(F.lit(1)).alias("repairs")).write.parquet(f"{folder}/repairs")
    return done


def verify_and_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "verify_and_repair")
    parts = []
    for table, d, plans in all_diffs(spark, tables_dir):
        src_name, dst_name = snapshot_names(table)
        key = plans[0].key
        repaired, actions = CMP.repair_target(t[dst_name], d, key)
        repaired.write.parquet(f"{folder}/{dst_name}")
        actions.write.parquet(f"{folder}/actions_{table}")
        again = CMP.diff_rows(t[src_name], spark.read.parquet(f"{folder}/{dst_name}"), plans)
        counts = (spark.read.parquet(f"{folder}/actions_{table}").groupBy("database_name")
                  .agg(F.count_if(F.col("action") == "insert").alias("inserted"),
                       F.count_if(F.col("action") == "update").alias("updated"),
                       F.count_if(F.col("action") == "delete").alias("deleted")))
        remaining = (again.groupBy("database_name")
                     .agg(F.count_if(~F.col("status").isin("success", "conditional_success")).alias("remaining")))
        dbs = spark.createDataFrame([(p.database_name,) for p in plans], "database_name string")
        parts.append(dbs.join(counts, "database_name", "left").join(remaining, "database_name", "left")
                     .select("database_name", F.lit(table).alias("table_name"),
                             *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("inserted", "updated", "deleted", "remaining")]))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ logs

def summarize_verify_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.reports import summarize_verify_logs as _summ
    return _summ(Tables(spark, tables_dir)["verify_logs"])


# ------------------------------------------------------------------ SQL statements of the same results

# Source and target tables paired by case-insensitive name.
DIFF_TABLE_LISTS_SQL = """
WITH s AS (
  SELECT DISTINCT lower(database_name) AS d, lower(schema_name) AS sc, lower(table_name) AS t,
         table_name AS source_name
  FROM catalog_columns
  WHERE side = 'source' AND schema_name NOT IN ('pg_catalog', 'information_schema', 'crdb_internal', 'pg_extension')),
t AS (
  SELECT DISTINCT lower(database_name) AS d, lower(schema_name) AS sc, lower(table_name) AS t,
         table_name AS target_name
  FROM catalog_columns
  WHERE side = 'target' AND schema_name NOT IN ('pg_catalog', 'information_schema', 'crdb_internal', 'pg_extension'))
SELECT coalesce(s.d, t.d) AS database_name, coalesce(s.sc, t.sc) AS schema_name, coalesce(s.t, t.t) AS table_name,
       source_name, target_name,
       CASE WHEN source_name IS NOT NULL AND target_name IS NOT NULL THEN 'common'
            WHEN source_name IS NOT NULL THEN 'missing' ELSE 'extraneous' END AS status
FROM s FULL OUTER JOIN t ON s.d = t.d AND s.sc = t.sc AND s.t = t.t
"""

# One page of store_alder orders after an exclusive cursor.
SCAN_KEY_RANGE_SQL = """
SELECT id, db_name, customer_id, order_number, status, created_at, paid_at, total_cents, shipping_country
FROM src_orders
WHERE db_name = 'store_alder' AND id > 800000000000001000 AND id < 800000000000500000
ORDER BY id LIMIT 500
"""

# Source order lines whose key appears among store_fir's target lines.
LOOKUP_KEYS_SQL = """
SELECT * FROM src_order_items s
WHERE EXISTS (SELECT 1 FROM dst_order_items d
              WHERE d.db_name = 'store_fir' AND d.order_id = s.order_id AND d.line_no = s.line_no)
"""

# Eight equal-width id ranges per database and their row counts.
SHARD_BY_KEY_SQL = """
WITH b AS (
  SELECT db_name, min(id) AS mn, max(id) AS mx FROM src_orders GROUP BY db_name),
b2 AS (
  SELECT db_name, mn, CASE WHEN mn = mx THEN 1 ELSE 8 END AS ns, greatest((mx - mn) // 8, 1) AS step FROM b),
sh AS (SELECT db_name, mn, step, ns, unnest(range(ns)) AS shard FROM b2),
c AS (
  SELECT o.db_name, least(greatest((o.id - b2.mn) // b2.step, 0), b2.ns - 1) AS shard, count(*) AS rows
  FROM src_orders o JOIN b2 USING (db_name) GROUP BY 1, 2)
SELECT sh.db_name AS database_name, CAST(sh.shard AS INTEGER) AS shard,
       CASE WHEN sh.shard > 0 THEN sh.mn + sh.shard * sh.step END AS lower_bound,
       CASE WHEN sh.shard < sh.ns - 1 THEN sh.mn + (sh.shard + 1) * sh.step END AS upper_bound,
       coalesce(c.rows, 0) AS rows
FROM sh LEFT JOIN c ON sh.db_name = c.db_name AND sh.shard = c.shard
"""

# Orders compared by (database, id).  store_dogwood's total_cents (float8 on
# the target) and store_fir's status (an enum on the target) are not compared.
DIFF_ROWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM dst_orders),
j AS (
  SELECT coalesce(s.db_name, t.db_name) AS database_name, coalesce(s.id, t.id) AS id,
         s.id IS NOT NULL AS sp, t.id IS NOT NULL AS tp,
         list_filter([
           CASE WHEN s.customer_id IS DISTINCT FROM t.customer_id THEN 'customer_id' END,
           CASE WHEN s.order_number IS DISTINCT FROM t.order_number THEN 'order_number' END,
           CASE WHEN s.db_name <> 'store_fir' AND s.status IS DISTINCT FROM t.status THEN 'status' END,
           CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
           CASE WHEN s.paid_at IS DISTINCT FROM t.paid_at THEN 'paid_at' END,
           CASE WHEN s.db_name <> 'store_dogwood' AND s.total_cents IS DISTINCT FROM t.total_cents
                THEN 'total_cents' END,
           CASE WHEN s.shipping_country IS DISTINCT FROM t.shipping_country THEN 'shipping_country' END],
           lambda x: x IS NOT NULL) AS mism
  FROM src_orders s FULL OUTER JOIN t ON s.db_name = t.db_name AND s.id = t.id)
SELECT database_name, id,
       CASE WHEN NOT tp THEN 'missing' WHEN NOT sp THEN 'extraneous'
            WHEN len(mism) > 0 THEN 'mismatching' ELSE 'success' END AS status,
       CASE WHEN sp AND tp THEN mism ELSE [] END AS mismatching_columns
FROM j
"""

# Keys of target orders without a source row.
EXTRANEOUS_ROWS_SQL = """
SELECT DISTINCT t.db_name AS database_name, t.id FROM dst_orders t
WHERE NOT EXISTS (SELECT 1 FROM src_orders s WHERE s.db_name = t.db_name AND s.id = t.id)
"""

# Source orders without a target row, with the compared values (columns a
# pair does not compare are NULL).
MISSING_ROWS_SQL = """
SELECT s.db_name AS database_name, s.id, s.customer_id, s.order_number,
       CASE WHEN s.db_name = 'store_fir' THEN NULL ELSE s.status END AS status,
       s.created_at, s.paid_at,
       CASE WHEN s.db_name = 'store_dogwood' THEN NULL ELSE s.total_cents END AS total_cents,
       s.shipping_country
FROM src_orders s
WHERE NOT EXISTS (SELECT 1 FROM dst_orders t WHERE t.db_name = s.db_name AND t.id = s.id)
"""

_COMMON_TABLES_SQL = """
WITH s AS (SELECT DISTINCT lower(database_name) AS d, lower(schema_name) AS sc, lower(table_name) AS t
           FROM catalog_columns WHERE side = 'source'),
     t AS (SELECT DISTINCT lower(database_name) AS d, lower(schema_name) AS sc, lower(table_name) AS t
           FROM catalog_columns WHERE side = 'target'),
     c AS (SELECT s.d AS database_name, s.sc AS schema_name, s.t AS table_name FROM s JOIN t USING (d, sc, t))
"""

# Common tables kept by the include/exclude regexes of REGEX_SELECTION.
SELECT_TABLES_SQL = _COMMON_TABLES_SQL + """
SELECT * FROM c
WHERE regexp_matches(schema_name, '.*') AND regexp_matches(table_name, 'order|cust')
  AND NOT (regexp_matches(schema_name, 'pub') AND regexp_matches(table_name, 'items$'))
"""

# Common tables matched by the glob selector of GLOB_SELECTORS.
SELECT_TABLES_GLOB_SQL = _COMMON_TABLES_SQL + """
SELECT * FROM c
WHERE regexp_full_match(database_name, 'store_[a-d].*') AND schema_name = 'public'
  AND regexp_full_match(table_name, 'order.')
"""

# Per-table sums of each shard's last summary line, and run completion.
SUMMARIZE_VERIFY_LOGS_SQL = """
WITH j AS (
  SELECT run_id, line_no, CAST(line AS JSON) AS v FROM verify_logs
  WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'),
e AS (
  SELECT run_id, line_no, v->>'event' AS event, v->>'database' AS database_name, v->>'schema' AS schema_name,
         v->>'table' AS table_name, CAST(v->>'shard' AS BIGINT) AS shard,
         CAST(v->>'rows_verified' AS BIGINT) AS rows_verified, CAST(v->>'rows_ok' AS BIGINT) AS rows_ok,
         CAST(v->>'rows_conditional' AS BIGINT) AS rows_conditional,
         CAST(v->>'rows_missing' AS BIGINT) AS rows_missing,
         CAST(v->>'rows_mismatched' AS BIGINT) AS rows_mismatched,
         CAST(v->>'columns_mismatched' AS BIGINT) AS columns_mismatched,
         CAST(v->>'rows_extraneous' AS BIGINT) AS rows_extraneous
  FROM j),
last AS (
  SELECT * FROM e WHERE event = 'table_summary'
  QUALIFY row_number() OVER (PARTITION BY run_id, database_name, schema_name, table_name, shard
                             ORDER BY line_no DESC) = 1)
SELECT run_id, database_name, schema_name, table_name, count(DISTINCT shard) AS shards,
       sum(rows_verified) AS rows_verified, sum(rows_ok) AS rows_ok, sum(rows_conditional) AS rows_conditional,
       sum(rows_missing) AS rows_missing, sum(rows_mismatched) AS rows_mismatched,
       sum(columns_mismatched) AS columns_mismatched, sum(rows_extraneous) AS rows_extraneous,
       run_id IN (SELECT run_id FROM e WHERE event = 'run_complete') AS completed
FROM last GROUP BY run_id, database_name, schema_name, table_name
"""

# Column-definition findings of every common table pair.
DIFF_COLUMNS_SQL = """
WITH s AS (SELECT * FROM catalog_columns WHERE side = 'source'),
t AS (SELECT * FROM catalog_columns WHERE side = 'target'),
pairs AS (
  SELECT DISTINCT lower(s.database_name) AS database_name, lower(s.table_name) AS table_name,
         s.database_name AS sd, s.schema_name AS ss, s.table_name AS st,
         t.database_name AS td, t.schema_name AS ts, t.table_name AS tt
  FROM s JOIN t ON lower(s.database_name) = lower(t.database_name)
   AND lower(s.schema_name) = lower(t.schema_name) AND lower(s.table_name) = lower(t.table_name)
  WHERE s.schema_name NOT IN ('pg_catalog', 'information_schema', 'crdb_internal', 'pg_extension')),
sc AS (SELECT p.database_name, p.table_name, c.column_name, c.not_null, lower(c.sql_type) AS ty, c.type_kind AS k
       FROM pairs p JOIN s c ON c.database_name = p.sd AND c.schema_name = p.ss AND c.table_name = p.st),
tc AS (SELECT p.database_name, p.table_name, c.column_name, c.not_null, lower(c.sql_type) AS ty, c.type_kind AS k
       FROM pairs p JOIN t c ON c.database_name = p.td AND c.schema_name = p.ts AND c.table_name = p.tt),
j AS (
  SELECT coalesce(sc.database_name, tc.database_name) AS database_name,
         coalesce(sc.table_name, tc.table_name) AS table_name,
         coalesce(sc.column_name, tc.column_name) AS column_name,
         sc.column_name IS NOT NULL AS in_s, tc.column_name IS NOT NULL AS in_t,
         sc.not_null AS s_nn, tc.not_null AS t_nn, sc.ty AS s_ty, tc.ty AS t_ty, sc.k AS s_k, tc.k AS t_k
  FROM sc FULL OUTER JOIN tc ON sc.database_name = tc.database_name AND sc.table_name = tc.table_name
                             AND sc.column_name = tc.column_name),
f AS (
  SELECT *, CASE WHEN s_ty IN ('int2', 'int4', 'int8') THEN 'int' WHEN s_ty IN ('float4', 'float8') THEN 'float'
                 WHEN s_ty IN ('text', 'varchar', 'char', 'name') THEN 'text'
                 WHEN s_ty IN ('json', 'jsonb') THEN 'json' END AS s_f,
            CASE WHEN t_ty IN ('int2', 'int4', 'int8') THEN 'int' WHEN t_ty IN ('float4', 'float8') THEN 'float'
                 WHEN t_ty IN ('text', 'varchar', 'char', 'name') THEN 'text'
                 WHEN t_ty IN ('json', 'jsonb') THEN 'json' END AS t_f
  FROM j),
ok AS (
  SELECT *, (s_ty = t_ty OR (s_k = 'enum' AND t_k = 'enum') OR coalesce(s_f = t_f, false)
             OR [s_ty, t_ty] IN (['timestamp', 'timestamptz'], ['timestamptz', 'timestamp'], ['varchar', 'uuid'],
                                 ['uuid', 'varchar'], ['text', 'varbit'], ['varbit', 'text'], ['text', 'jsonb'],
                                 ['jsonb', 'text'], ['text', 'inet'], ['inet', 'text'], ['int2', 'bool'])) AS types_ok
  FROM f)
SELECT database_name, table_name, column_name, 'missing_column' AS finding FROM ok WHERE in_s AND NOT in_t
UNION ALL SELECT database_name, table_name, column_name, 'extraneous_column' FROM ok WHERE in_t AND NOT in_s
UNION ALL SELECT database_name, table_name, column_name, 'nullability_mismatch' FROM ok
  WHERE in_s AND in_t AND s_nn <> t_nn
UNION ALL SELECT database_name, table_name, column_name, 'type_mismatch' FROM ok WHERE in_s AND in_t AND NOT types_ok
"""

# Whether the rows of each common pair can be compared, and the first reason not.
CHECK_VERIFIABLE_SQL = """
WITH s AS (SELECT * FROM catalog_columns WHERE side = 'source'),
t AS (SELECT * FROM catalog_columns WHERE side = 'target'),
pairs AS (
  SELECT DISTINCT lower(s.database_name) AS database_name, lower(s.table_name) AS table_name,
         s.database_name AS sd, s.schema_name AS ss, s.table_name AS st,
         t.database_name AS td, t.schema_name AS ts, t.table_name AS tt
  FROM s JOIN t ON lower(s.database_name) = lower(t.database_name)
   AND lower(s.schema_name) = lower(t.schema_name) AND lower(s.table_name) = lower(t.table_name)
  WHERE s.schema_name NOT IN ('pg_catalog', 'information_schema', 'crdb_internal', 'pg_extension')),
sc AS (SELECT p.database_name, p.table_name, c.* EXCLUDE (database_name, table_name)
       FROM pairs p JOIN s c ON c.database_name = p.sd AND c.schema_name = p.ss AND c.table_name = p.st),
tc AS (SELECT p.database_name, p.table_name, c.* EXCLUDE (database_name, table_name)
       FROM pairs p JOIN t c ON c.database_name = p.td AND c.schema_name = p.ts AND c.table_name = p.tt),
fam AS (SELECT * FROM (VALUES ('int2', 'int'), ('int4', 'int'), ('int8', 'int'), ('float4', 'float'),
                              ('float8', 'float'), ('text', 'text'), ('varchar', 'text'), ('char', 'text'),
                              ('name', 'text'), ('json', 'json'), ('jsonb', 'json')) v(ty, f)),
keycols AS (
  SELECT a.database_name, a.table_name, a.column_name, a.pk_position,
         b.column_name IS NOT NULL AND (lower(a.sql_type) = lower(b.sql_type)
           OR (a.type_kind = 'enum' AND b.type_kind = 'enum')
           OR coalesce((SELECT f FROM fam WHERE ty = lower(a.sql_type)) = (SELECT f FROM fam WHERE ty = lower(b.sql_type)), false)
           OR [lower(a.sql_type), lower(b.sql_type)] IN (['timestamp', 'timestamptz'], ['timestamptz', 'timestamp'],
                ['varchar', 'uuid'], ['uuid', 'varchar'], ['text', 'varbit'], ['varbit', 'text'], ['text', 'jsonb'],
                ['jsonb', 'text'], ['text', 'inet'], ['inet', 'text'], ['int2', 'bool'])) AS types_ok,
         CASE WHEN lower(a.sql_type) IN ('text', 'varchar', 'char', 'name')
                   AND lower(b.sql_type) IN ('text', 'varchar', 'char', 'name')
              THEN a."collation" IS NOT DISTINCT FROM b."collation"
                   OR split_part(a."collation", '.', 1) = split_part(b."collation", '.', 1)
                   OR (contains(a."collation", '.') AND contains(b."collation", '.')
                       AND (contains(lower(split_part(a."collation", '.', -1)), 'utf8')
                            OR contains(split_part(a."collation", '.', -1), 'UTF-8'))
                       AND (contains(lower(split_part(b."collation", '.', -1)), 'utf8')
                            OR contains(split_part(b."collation", '.', -1), 'UTF-8')))
              END AS coll_ok
  FROM sc a LEFT JOIN tc b ON a.database_name = b.database_name AND a.table_name = b.table_name
                           AND a.column_name = b.column_name
  WHERE a.pk_position IS NOT NULL),
sk AS (SELECT database_name, table_name, list(column_name ORDER BY pk_position) AS keys,
              bool_and(types_ok) AS types_ok, bool_and(coalesce(coll_ok, true)) AS coll_ok
       FROM keycols GROUP BY database_name, table_name),
tk AS (SELECT database_name, table_name, list(column_name ORDER BY pk_position) AS keys
       FROM tc WHERE pk_position IS NOT NULL GROUP BY database_name, table_name),
r AS (
  SELECT p.database_name, p.table_name, coalesce(sk.keys, []) AS key_columns,
         CASE WHEN sk.keys IS NULL THEN 'no_primary_key'
              WHEN sk.keys IS DISTINCT FROM coalesce(tk.keys, []) OR NOT sk.types_ok THEN 'primary_key_mismatch'
              WHEN NOT sk.coll_ok THEN 'collation_mismatch' END AS reason
  FROM (SELECT DISTINCT database_name, table_name FROM pairs) p
  LEFT JOIN sk USING (database_name, table_name) LEFT JOIN tk USING (database_name, table_name))
SELECT database_name, table_name, reason IS NULL AS verifiable, reason, key_columns FROM r
"""

# Schema-only verdict per database, from the three catalog comparisons above.
VERIFY_SCHEMAS_ONLY_SQL = f"""
WITH tl AS ({DIFF_TABLE_LISTS_SQL}),
dc AS ({DIFF_COLUMNS_SQL}),
cv AS ({CHECK_VERIFIABLE_SQL}),
per_db AS (
  SELECT database_name, count(*) FILTER (WHERE status = 'common') AS tables_common,
         count(*) FILTER (WHERE status = 'missing') AS tables_missing,
         count(*) FILTER (WHERE status = 'extraneous') AS tables_extraneous
  FROM tl GROUP BY database_name),
f AS (
  SELECT database_name, sum(n) AS definition_findings FROM (
    SELECT database_name, count(*) AS n FROM dc GROUP BY database_name
    UNION ALL SELECT database_name, count(*) FILTER (WHERE NOT verifiable) FROM cv GROUP BY database_name)
  GROUP BY database_name),
v AS (SELECT database_name, count(*) FILTER (WHERE verifiable) AS tables_verifiable FROM cv GROUP BY database_name)
SELECT database_name, tables_common, tables_missing, tables_extraneous,
       CAST(coalesce(definition_findings, 0) AS BIGINT) AS definition_findings,
       coalesce(tables_verifiable, 0) AS tables_verifiable,
       tables_missing = 0 AND tables_extraneous = 0 AND coalesce(definition_findings, 0) = 0 AS passed
FROM per_db LEFT JOIN f USING (database_name) LEFT JOIN v USING (database_name)
"""

# Differing cells of orders present on both sides, values as text (store_dogwood's
# total_cents and store_fir's status are not compared).
MISMATCHED_CELLS_SQL = """
WITH t AS (SELECT DISTINCT * FROM dst_orders)
SELECT s.db_name AS database_name, s.id, 'customer_id' AS column_name, CAST(s.customer_id AS VARCHAR) AS source_value, CAST(t.customer_id AS VARCHAR) AS target_value
FROM src_orders s JOIN t ON s.db_name = t.db_name AND s.id = t.id WHERE s.customer_id IS DISTINCT FROM t.customer_id
UNION ALL
SELECT s.db_name AS database_name, s.id, 'order_number' AS column_name, s.order_number AS source_value, t.order_number AS target_value
FROM src_orders s JOIN t ON s.db_name = t.db_name AND s.id = t.id WHERE s.order_number IS DISTINCT FROM t.order_number
UNION ALL
SELECT s.db_name AS database_name, s.id, 'status' AS column_name, s.status AS source_value, t.status AS target_value
FROM src_orders s JOIN t ON s.db_name = t.db_name AND s.id = t.id WHERE s.db_name <> 'store_fir' AND s.status IS DISTINCT FROM t.status
UNION ALL
SELECT s.db_name AS database_name, s.id, 'created_at' AS column_name, strftime(s.created_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, strftime(t.created_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS target_value
FROM src_orders s JOIN t ON s.db_name = t.db_name AND s.id = t.id WHERE s.created_at IS DISTINCT FROM t.created_at
UNION ALL
SELECT s.db_name AS database_name, s.id, 'paid_at' AS column_name, strftime(s.paid_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, strftime(t.paid_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS target_value
FROM src_orders s JOIN t ON s.db_name = t.db_name AND s.id = t.id WHERE s.paid_at IS DISTINCT FROM t.paid_at
UNION ALL
SELECT s.db_name AS database_name, s.id, 'total_cents' AS column_name, CAST(s.total_cents AS VARCHAR) AS source_value, CAST(t.total_cents AS VARCHAR) AS target_value
FROM src_orders s JOIN t ON s.db_name = t.db_name AND s.id = t.id WHERE s.db_name <> 'store_dogwood' AND s.total_cents IS DISTINCT FROM t.total_cents
UNION ALL
SELECT s.db_name AS database_name, s.id, 'shipping_country' AS column_name, s.shipping_country AS source_value, t.shipping_country AS target_value
FROM src_orders s JOIN t ON s.db_name = t.db_name AND s.id = t.id WHERE s.shipping_country IS DISTINCT FROM t.shipping_country
"""

# Orders comparison counts per database and equal-width id shard.
SUMMARIZE_DIFF_BY_SHARD_SQL = f"""
WITH d AS ({DIFF_ROWS_SQL}),
b AS (SELECT db_name, min(id) AS mn, max(id) AS mx FROM src_orders GROUP BY db_name),
b2 AS (SELECT db_name, mn, CASE WHEN mn = mx THEN 1 ELSE 8 END AS ns, greatest((mx - mn) // 8, 1) AS step FROM b),
sh AS (SELECT db_name, unnest(range(ns)) AS shard FROM b2),
x AS (SELECT d.*, least(greatest((d.id - b2.mn) // b2.step, 0), b2.ns - 1) AS shard
      FROM d JOIN b2 ON d.database_name = b2.db_name),
c AS (
  SELECT database_name, shard,
         count(*) FILTER (WHERE status = 'success') AS success,
         count(*) FILTER (WHERE status = 'conditional_success') AS conditional_success,
         count(*) FILTER (WHERE status = 'missing') AS missing,
         count(*) FILTER (WHERE status = 'mismatching') AS mismatching,
         sum(len(mismatching_columns)) AS column_mismatch,
         count(*) FILTER (WHERE status = 'extraneous') AS extraneous
  FROM x GROUP BY database_name, shard)
SELECT sh.db_name AS database_name, CAST(sh.shard AS INTEGER) AS shard,
       CAST(coalesce(c.success + c.conditional_success + c.missing + c.mismatching, 0) AS BIGINT) AS verified,
       coalesce(c.success, 0) AS success, coalesce(c.conditional_success, 0) AS conditional_success,
       coalesce(c.missing, 0) AS missing, coalesce(c.mismatching, 0) AS mismatching,
       CAST(coalesce(c.column_mismatch, 0) AS BIGINT) AS column_mismatch, coalesce(c.extraneous, 0) AS extraneous
FROM sh LEFT JOIN c ON sh.db_name = c.database_name AND sh.shard = c.shard
"""
