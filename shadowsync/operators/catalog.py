"""Catalog comparison: table lists, table selection, column definitions and
whether the rows of a table pair can be compared at all.

Catalog frames hold one row per column (``side, database_name, schema_name,
table_name, ordinal, column_name, sql_type, type_kind, not_null, collation,
pk_position``), so one job covers every table of every database.
"""

from __future__ import annotations

import re
from fnmatch import translate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Schemas holding system catalogs, never compared.
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema", "crdb_internal", "pg_extension")

# Type families whose members compare by value.
TYPE_FAMILIES = {
    "int2": "int", "int4": "int", "int8": "int",
    "float4": "float", "float8": "float",
    "text": "text", "varchar": "text", "char": "text", "name": "text",
    "json": "json", "jsonb": "json",
}
# Unlike types that may still be compared (in either direction).
ALLOWED_PAIRS = (("timestamp", "timestamptz"), ("varchar", "uuid"), ("text", "varbit"),
                 ("text", "jsonb"), ("text", "inet"))
# Allowed only with the first type on the source side.
ALLOWED_SOURCE_TARGET = (("int2", "bool"),)

PAIR_KEY = ["database_name", "schema_name", "table_name"]


def _tables(catalog: DataFrame, side: str) -> DataFrame:
    return (catalog.filter((F.col("side") == side) & ~F.col("schema_name").isin(*SYSTEM_SCHEMAS))
            .select(F.lower("database_name").alias("database_name"),
                    F.lower("schema_name").alias("schema_name"),
                    F.lower("table_name").alias("table_name"),
                    F.col("database_name").alias(f"{side}_database"),
                    F.col("schema_name").alias(f"{side}_schema"),
                    F.col("table_name").alias(f"{side}_name"))
            .distinct())


def diff_table_lists(catalog: DataFrame) -> DataFrame:
    """Pair source and target tables by case-insensitive name; status
    ``common``, ``missing`` (source only) or ``extraneous`` (target only).
    Also carries the exact database and schema spellings of each side."""
    j = _tables(catalog, "source").join(_tables(catalog, "target"), PAIR_KEY, "full_outer")
    status = (F.when(F.col("source_name").isNotNull() & F.col("target_name").isNotNull(), "common")
              .when(F.col("source_name").isNotNull(), "missing").otherwise("extraneous"))
    return j.withColumn("status", status)


def posix_to_java(regex: str) -> str:
    """Translate POSIX bracket classes, which Java regexes lack."""
    classes = {"alpha": r"\p{Alpha}", "digit": r"\d", "alnum": r"\p{Alnum}", "upper": r"\p{Upper}",
               "lower": r"\p{Lower}", "space": r"\s", "punct": r"\p{Punct}", "xdigit": r"\p{XDigit}",
               "word": r"\w", "blank": r"\p{Blank}", "cntrl": r"\p{Cntrl}", "print": r"\p{Print}",
               "graph": r"\p{Graph}"}
    return re.sub(r"\[:(\w+):\]", lambda m: classes.get(m.group(1), m.group(0)), regex)


def select_tables(tables: DataFrame, include_schema: str = ".*", include_table: str = ".*",
                  exclude_schema: str | None = None, exclude_table: str | None = None) -> DataFrame:
    """Keep tables whose lower-case schema and table names both match the
    include regexes, unless both match the exclude regexes (unanchored)."""
    keep = (F.col("schema_name").rlike(posix_to_java(include_schema))
            & F.col("table_name").rlike(posix_to_java(include_table)))
    if exclude_schema is not None and exclude_table is not None:
        keep = keep & ~(F.col("schema_name").rlike(posix_to_java(exclude_schema))
                        & F.col("table_name").rlike(posix_to_java(exclude_table)))
    return tables.filter(keep)


def select_tables_glob(tables: DataFrame, selectors: list[dict]) -> DataFrame:
    """Tables matched by any selector; each selector (``database``,
    ``schema`` default ``public``, ``table`` default ``*``) is evaluated on
    its own and the results are united."""
    cond: Column | None = None
    for sel in selectors:
        c = (F.col("database_name").rlike("^" + translate(sel.get("database") or "*"))
             & F.col("schema_name").rlike("^" + translate(sel.get("schema") or "public"))
             & F.col("table_name").rlike("^" + translate(sel.get("table") or "*")))
        cond = c if cond is None else (cond | c)
    return tables.filter(cond if cond is not None else F.lit(False))


def comparable(src_type: Column, tgt_type: Column, src_kind: Column, tgt_kind: Column) -> Column:
    """Whether values of the two column types can be compared."""
    st, tt = F.lower(src_type), F.lower(tgt_type)
    fam = F.create_map(*[x for k, v in TYPE_FAMILIES.items() for x in (F.lit(k), F.lit(v))])
    pairs = [(a, b) for a, b in ALLOWED_PAIRS] + [(b, a) for a, b in ALLOWED_PAIRS] + list(ALLOWED_SOURCE_TARGET)
    pair_ok = F.lit(False)
    for a, b in pairs:
        pair_ok = pair_ok | ((st == a) & (tt == b))
    return (F.coalesce(st == tt, F.lit(False))
            | ((F.lower(src_kind) == "enum") & (F.lower(tgt_kind) == "enum"))
            | F.coalesce(F.try_element_at(fam, st) == F.try_element_at(fam, tt), F.lit(False))
            | pair_ok)


def paired_columns(catalog: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Columns of each common table pair, paired by exact name (full outer):
    ``s`` and ``t`` structs hold each side's definition."""
    tl = tables if tables is not None else diff_table_lists(catalog).filter(F.col("status") == "common")
    cols = ["ordinal", "column_name", "sql_type", "type_kind", "not_null", "collation", "pk_position",
            "generated_expr"]
    pairs = tl.select(*[F.col(k).alias(f"_p_{k}") for k in PAIR_KEY], "source_database", "source_schema",
                      "source_name", "target_database", "target_schema", "target_name")

    def side_columns(side: str, struct_name: str) -> DataFrame:
        c = catalog.filter(F.col("side") == side)
        j = c.join(F.broadcast(pairs), (c.database_name == pairs[f"{side}_database"])
                   & (c.schema_name == pairs[f"{side}_schema"]) & (c.table_name == pairs[f"{side}_name"]))
        return j.select(*[F.col(f"_p_{k}").alias(k) for k in PAIR_KEY], F.col("column_name").alias("_col"),
                        F.struct(*[c[x] for x in cols]).alias(struct_name))

    src = side_columns("source", "s")
    tgt = side_columns("target", "t")
    j = src.join(tgt, PAIR_KEY + ["_col"], "full_outer")
    return (j.withColumnRenamed("_col", "column_name")
            .withColumn("types_ok", comparable(F.col("s.sql_type"), F.col("t.sql_type"),
                                               F.col("s.type_kind"), F.col("t.type_kind"))))


def diff_columns(catalog: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Definition findings of each common pair: ``missing_column``,
    ``extraneous_column``, ``nullability_mismatch``, ``type_mismatch``."""
    pc = paired_columns(catalog, tables)
    findings = F.array(
        F.when(F.col("t").isNull(), F.lit("missing_column")),
        F.when(F.col("s").isNull(), F.lit("extraneous_column")),
        F.when(F.col("s").isNotNull() & F.col("t").isNotNull()
               & (F.col("s.not_null") != F.col("t.not_null")), F.lit("nullability_mismatch")),
        F.when(F.col("s").isNotNull() & F.col("t").isNotNull() & ~F.col("types_ok"), F.lit("type_mismatch")))
    return (pc.select(*PAIR_KEY, "column_name", F.explode(findings).alias("finding"))
            .filter(F.col("finding").isNotNull()))


def compared_columns(catalog: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Columns present on both sides with comparable types: the columns rows
    are compared on (keys included), with both definitions."""
    return paired_columns(catalog, tables).filter(F.col("s").isNotNull() & F.col("t").isNotNull()
                                                  & F.col("types_ok"))


def _collation_ok(a: Column, b: Column) -> Column:
    utf8 = lambda c: F.substring_index(c, ".", -1).rlike("utf8|UTF-8")
    has_dot = lambda c: c.contains(".")
    return (F.coalesce(a == b, a.isNull() & b.isNull())
            | F.coalesce(F.substring_index(a, ".", 1) == F.substring_index(b, ".", 1), F.lit(False))
            | F.coalesce(has_dot(a) & has_dot(b) & utf8(a) & utf8(b), F.lit(False)))


def check_verifiable(catalog: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Per common pair: verifiable, the first reason it is not
    (``no_primary_key``, ``primary_key_mismatch``, ``collation_mismatch``),
    and the source key columns in order."""
    pc = paired_columns(catalog, tables)
    string_fams = ("text", "varchar", "char", "name")
    is_str = lambda c: F.lower(c).isin(*string_fams)
    agg = (pc.groupBy(*PAIR_KEY)
           .agg(F.array_sort(F.collect_list(F.when(F.col("s.pk_position").isNotNull(),
                                                   F.struct(F.col("s.pk_position"), F.col("column_name")))))
                .alias("_sk"),
                F.array_sort(F.collect_list(F.when(F.col("t.pk_position").isNotNull(),
                                                   F.struct(F.col("t.pk_position"), F.col("column_name")))))
                .alias("_tk"),
                F.bool_and(F.when(F.col("s.pk_position").isNotNull(), F.coalesce(F.col("types_ok"), F.lit(False))))
                .alias("_key_types"),
                F.bool_and(F.when(F.col("s.pk_position").isNotNull() & is_str("s.sql_type") & is_str("t.sql_type"),
                                  _collation_ok(F.col("s.collation"), F.col("t.collation"))))
                .alias("_key_coll")))
    sk = F.transform("_sk", lambda x: x["column_name"])
    tk = F.transform("_tk", lambda x: x["column_name"])
    reason = (F.when(F.size("_sk") == 0, "no_primary_key")
              .when((sk != tk) | ~F.coalesce(F.col("_key_types"), F.lit(True)), "primary_key_mismatch")
              .when(~F.coalesce(F.col("_key_coll"), F.lit(True)), "collation_mismatch"))
    return agg.select(*PAIR_KEY, reason.isNull().alias("verifiable"), reason.alias("reason"),
                      sk.alias("key_columns"))
