"""Load snapshots into tables with constraints, setting aside the rows that cannot be loaded.

Which tables, columns, keys and foreign keys there are is read from the catalog on the driver; the
rows themselves are checked and followed by joins, for all databases at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, write_through
from . import constraints as CN

# Spark types of columns that the source lacks, by declared type; all others are text.
TYPES = {"int2": "smallint", "int4": "int", "int8": "bigint", "float4": "float", "float8": "double", "bool": "boolean",
         "date": "date", "timestamp": "timestamp_ntz", "timestamptz": "timestamp", "bytea": "binary"}
# Columns that as_target_tables adds.
ADDED = ("table_name", "key_json", "row_key")
ROW = ["database_name", "table_name", "key_json"]


def _chosen(cases: dict[str, Column], otherwise: Column) -> Column:
    """The value that the row's database has in ``cases``."""
    for database, value in cases.items():
        otherwise = F.when(F.col("db_name") == database, value).otherwise(otherwise)
    return otherwise


def as_target_tables(snapshots: dict[str, DataFrame], catalog_columns: DataFrame) -> dict[str, DataFrame]:
    """Source rows in the columns of the target tables that they are loaded into.

    ``snapshots`` maps lower-case table names to rows of many databases (``db_name``).  A table is paired
    with the table of the same database and name, ignoring case; rows without such a table are left out.
    Columns are matched by exact name: those that the target lacks are dropped, those that the source lacks are
    null, and generated ones are computed.  Adds ``table_name``, as the target spells it, ``key_json`` in the
    order of the target's key, and ``row_key``, the same key in the order of the snapshot's columns."""
    sides: dict[str, dict[tuple[str, str], list]] = {"source": {}, "target": {}}
    for c in catalog_columns.collect():
        sides[c.side].setdefault((c.table_name.lower(), c.database_name), []).append(c)
    out = {}
    for table, rows in snapshots.items():
        targets = {db: cols for (name, db), cols in sides["target"].items() if name == table}
        given = {db: {c.column_name for c in cols} & set(rows.columns) for (name, db), cols in sides["source"].items() if name == table}
        if not targets.keys() & given.keys():
            continue
        keys, row_keys, names, copied, generated, types = {}, {}, {}, {}, {}, {}
        for db, cols in targets.items():
            names[db] = F.lit(cols[0].table_name)
            key = [c.column_name for c in sorted(cols, key=lambda c: c.pk_position or 0) if c.pk_position]
            keys[db] = F.to_json(F.struct(*key))
            row_keys[db] = F.to_json(F.struct(*[c for c in rows.columns if c in key]))
            for c in cols:
                copied.setdefault(c.column_name, [])
                types.setdefault(c.column_name, rows.schema[c.column_name].dataType if c.column_name in rows.columns else TYPES.get(c.sql_type, "string"))
                if c.generated_expr:
                    generated.setdefault(c.column_name, {})[db] = F.expr(c.generated_expr).cast(types[c.column_name])
                elif c.column_name in given.get(db, ()):
                    copied[c.column_name].append(db)
        value = lambda name, dbs: F.when(F.col("db_name").isin(*dbs), F.col(name)) if dbs else F.lit(None).cast(types[name])
        loaded = (rows.filter(F.col("db_name").isin(*(targets.keys() & given.keys())))
                  .select("db_name", *[value(name, dbs).alias(name) for name, dbs in copied.items()]))
        loaded = loaded.select(*[_chosen(generated.get(name, {}), F.col(name)).alias(name) for name in loaded.columns])
        text = F.lit(None).cast("string")
        out[table] = loaded.select("*", _chosen(names, text).alias("table_name"), _chosen(keys, text).alias("key_json"),
                                   _chosen(row_keys, text).alias("row_key"))
    return out


def _references(tables: dict[str, DataFrame], constraints: DataFrame) -> dict[tuple, list[str]]:
    """Foreign keys between the tables, each with the databases that declare it."""
    found: dict[tuple, list[str]] = {}
    for c in constraints.filter((F.col("side") == "target") & (F.col("kind") == "foreign_key")).collect():
        child, parent = c.table_name.lower(), c.ref_table.lower()
        if child in tables and parent in tables and set(c.columns) <= set(tables[child].columns):
            found.setdefault((child, parent, c.constraint_name, tuple(c.columns), tuple(c.ref_columns)), []).append(c.database_name)
    return found


def rows_to_set_aside(tables: dict[str, DataFrame], catalog_columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Rows of :func:`as_target_tables` that cannot be loaded, with ``level`` and ``constraint_names``.

    Level 0 violates a constraint with all rows present; if rows repeat a unique value, all of them do.  Each
    further level holds the rows left that name a row of the level before, whatever their foreign key does on
    deletion.  There are as many steps as levels, and each joins only the rows of the last one."""
    names = F.array_sort(F.collect_set("constraint_name")).alias("constraint_names")
    violations = CN.check_constraints(tables, catalog_columns, constraints)
    last = write_through(violations.groupBy(*ROW).agg(F.lit(0).alias("level"), names), "set-aside")
    levels = [last]
    references = _references(tables, constraints)
    while references and not last.isEmpty():
        named = []
        for (child, parent, constraint, columns, ref_columns), databases in references.items():
            here = F.col("db_name").isin(*databases)
            rows = last.filter(F.lower("table_name") == parent).select(F.col("database_name").alias("db_name"), "key_json").distinct()
            gone = (tables[parent].filter(here).join(broadcast_if_small(rows), ["db_name", "key_json"], "left_semi")
                    .select("db_name", *[F.col(ref).alias(name) for ref, name in zip(ref_columns, columns)]).distinct())
            named.append(tables[child].filter(here).join(gone, ["db_name", *columns], "left_semi")
                         .select(F.col("db_name").alias("database_name"), "table_name", "key_json", F.lit(constraint).alias("constraint_name")))
        before = reduce(DataFrame.unionByName, levels).select(*ROW)
        found = reduce(DataFrame.unionByName, named).join(before, ROW, "left_anti")
        last = write_through(found.groupBy(*ROW).agg(F.lit(len(levels)).alias("level"), names), "set-aside")
        levels.append(last)
    return reduce(DataFrame.unionByName, levels)


def split_rows(tables: dict[str, DataFrame], aside: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows to load, by table, and the rows set aside as JSON with their key, level and reasons."""
    loaded, kept_out = {}, []
    for table, rows in tables.items():
        mine = aside.filter(F.lower("table_name") == table).withColumnRenamed("database_name", "db_name").drop("table_name")
        loaded[table] = rows.join(mine, ["db_name", "key_json"], "left_anti").drop(*ADDED)
        columns = [c for c in loaded[table].columns if c != "db_name"]
        kept_out.append(rows.join(mine, ["db_name", "key_json"]).select(
            F.col("db_name").alias("database_name"), "table_name", F.col("row_key").alias("key_json"), "level", "constraint_names",
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row_json")))
    return loaded, reduce(DataFrame.unionByName, kept_out)
