"""Folding row changes into keyed shadow tables.

A change row (see :func:`shadowsync.operators.feed.changes`) carries its
destination (``mapping_id``, ``dest_table``), arrival position
(``request_seq``, ``pos``), commit time ``hlc``, the typed key ``key_json`` and
the typed image (``row_json`` and ``values``).

"Last event per key" is an aggregation with ``max`` over a struct whose
leading fields are the ordering, so Spark combines partial maxima map-side:
a hot key costs one row per map task in the shuffle, never a whole group in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = ["mapping_id", "dest_table", "key_json"]
PAYLOAD = ["op", "hlc", "row_json", "values"]


def collapse_changes(changes: DataFrame, order: str = "arrival") -> DataFrame:
    """Keep the last change per destination key, deletes included.

    ``order='arrival'`` orders by (request_seq, pos); ``order='hlc'`` by commit
    time, ties to the later arrival, and ignores changes without commit time
    (see :func:`changes_without_hlc` for that side output)."""
    if order == "arrival":
        ordering = ["request_seq", "pos"]
        src = changes
    elif order == "hlc":
        ordering = ["hlc", "request_seq", "pos"]
        src = changes.filter(F.col("hlc").isNotNull())
    else:
        raise ValueError(f"unknown order {order!r}")
    rest = [c for c in ["request_seq", "pos"] + PAYLOAD if c not in ordering and c in src.columns]
    best = F.max(F.struct(*ordering, *rest)).alias("_w")
    return src.groupBy(*KEY).agg(best).select(*KEY, "_w.*")


def changes_without_hlc(changes: DataFrame) -> DataFrame:
    """Changes that cannot take part in commit-time ordering."""
    return changes.filter(F.col("hlc").isNull())


def merge_into_shadow(shadow: DataFrame | None, collapsed: DataFrame) -> DataFrame:
    """Apply collapsed changes to a shadow: an upsert replaces the whole row, a
    delete removes the key (and is ignored when the key is absent).

    Applying the same collapsed batch again gives the same shadow."""
    upserts = collapsed.filter(F.col("op") == "upsert").drop("op")
    if shadow is None:
        return upserts
    kept = shadow.join(collapsed.select(*KEY), KEY, "left_anti")
    return kept.unionByName(upserts, allowMissingColumns=True)


def state_as_of(changes: DataFrame, hlc_limit) -> DataFrame:
    """Rows as they stood at commit time ``hlc_limit``: changes up to that time,
    the greatest commit time winning per key, deleted keys left out."""
    upto = changes.filter(F.col("hlc").isNotNull() & (F.col("hlc") <= F.lit(hlc_limit).cast("decimal(38,10)")))
    return collapse_changes(upto, "hlc").filter(F.col("op") == "upsert")


def stale_replays(changes: DataFrame) -> DataFrame:
    """Keys whose final state differs between arrival order and commit-time
    order, for keys whose changes all carry a commit time."""
    agg = (changes.groupBy(*KEY)
           .agg(F.count_if(F.col("hlc").isNull()).alias("_no_hlc"),
                F.max(F.struct("request_seq", "pos", "hlc", "op", "values")).alias("a"),
                F.max(F.struct("hlc", "request_seq", "pos", "op", "values")).alias("h")))
    differs = ((F.col("a.op") != F.col("h.op"))
               | ((F.col("a.op") == "upsert") & (F.col("a.values") != F.col("h.values"))))
    return (agg.filter((F.col("_no_hlc") == 0) & differs)
            .select(*KEY, F.col("a.request_seq").alias("arrival_seq"),
                    F.col("a.pos").alias("arrival_pos"), F.col("h.request_seq").alias("hlc_seq"),
                    F.col("h.pos").alias("hlc_pos"), F.col("a.hlc").alias("arrival_hlc"),
                    F.col("h.hlc").alias("latest_hlc")))


def append_keyless(shadow: DataFrame | None, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append upserts to a table without a primary key, duplicates kept.

    Returns ``(shadow, rejects)``: deletes cannot address a row of a keyless
    table and are returned as rejects."""
    ups = changes.filter(F.col("op") == "upsert")
    rejects = (changes.filter(F.col("op") == "delete")
               .withColumn("error", F.lit("delete_without_key")))
    out = ups if shadow is None else shadow.unionByName(ups, allowMissingColumns=True)
    return out, rejects


def typed_columns(values: str | Column, columns: dict[str, str]) -> list[Column]:
    """Columns of a typed image (``array<struct<name, sv>>``) cast to Spark types."""
    vals = F.map_from_entries(F.transform(values, lambda v: F.struct(v["name"], v["sv"])))
    return [F.try_element_at(vals, F.lit(name)).cast(dtype).alias(name)
            for name, dtype in columns.items()]


def table_depths(mapping_tables: DataFrame, constraints: DataFrame,
                 max_tables: int = 100_000) -> DataFrame:
    """Depth of each mapped destination table in its mapping's foreign-key
    graph: 1 for a table referencing no other mapped table, else one more
    than its deepest referenced table.  Self references and references to
    unmapped tables are ignored; tables of a mapping with a cycle get a NULL
    depth.

    The graph is configuration metadata (one node per mapped table), so after
    a size check it is resolved on the driver and returned as a small frame.
    """
    spark = mapping_tables.sparkSession
    mt = mapping_tables.select("mapping_id", "dest_database", "dest_schema", "dest_table",
                               "table_order").dropDuplicates()
    fk = (constraints.filter((F.col("side") == "target") & (F.col("kind") == "foreign_key"))
          .select(F.col("database_name").alias("dest_database"), F.col("schema_name").alias("dest_schema"),
                  F.col("table_name").alias("dest_table"), "ref_table"))
    edges = (mt.join(fk, ["dest_database", "dest_schema", "dest_table"])
             .join(mt.select("mapping_id", F.col("dest_table").alias("ref_table")), ["mapping_id", "ref_table"])
             .filter(F.col("ref_table") != F.col("dest_table"))
             .select("mapping_id", "dest_table", "ref_table").distinct())
    if mt.count() > max_tables:
        raise ValueError("mapping configuration too large to order on the driver")
    nodes = [(r.mapping_id, r.dest_table, r.table_order) for r in mt.collect()]
    refs: dict[tuple[str, str], set[str]] = {}
    for r in edges.collect():
        refs.setdefault((r.mapping_id, r.dest_table), set()).add(r.ref_table)
    depth: dict[tuple[str, str], int | None] = {}
    by_mapping: dict[str, list[str]] = {}
    for m, t, _ in nodes:
        by_mapping.setdefault(m, []).append(t)
    for m, tables in by_mapping.items():
        resolved: dict[str, int] = {}
        for _ in range(len(tables) + 1):
            for t in tables:
                if t in resolved:
                    continue
                parents = refs.get((m, t), set())
                if all(p in resolved for p in parents):
                    resolved[t] = 1 + max((resolved[p] for p in parents), default=0)
        cyclic = len(resolved) < len(tables)
        for t in tables:
            depth[(m, t)] = None if cyclic else resolved[t]
    rows = [(m, t, o, depth[(m, t)]) for m, t, o in nodes]
    return spark.createDataFrame(rows, "mapping_id string, dest_table string, table_order int, depth int")


def table_steps(depths: DataFrame) -> DataFrame:
    """Position of each table in parent-first order and the number of tables
    of its mapping; mappings with a cycle are left out."""
    w = Window.partitionBy("mapping_id")
    return (depths.withColumn("_cycle", F.max(F.col("depth").isNull().cast("int")).over(w))
            .filter(F.col("_cycle") == 0)
            .withColumn("position", F.row_number().over(w.orderBy("depth", "table_order", "dest_table")))
            .withColumn("n_tables", F.count(F.lit(1)).over(w))
            .select("mapping_id", "dest_table", "depth", "table_order", "position", "n_tables"))


def order_mutations(collapsed: DataFrame, depths: DataFrame) -> DataFrame:
    """Step of each collapsed change for a constrained sink: upserts by
    parent-first table order, then deletes by child-first order.  Mappings
    with a foreign-key cycle get no rows."""
    steps = F.broadcast(table_steps(depths))
    step = (F.when(F.col("op") == "upsert", F.col("position"))
            .otherwise(F.col("n_tables") + F.col("n_tables") - F.col("position") + 1))
    return (collapsed.join(steps, ["mapping_id", "dest_table"])
            .select("mapping_id", "dest_table", "key_json", "op", step.cast("int").alias("step")))
