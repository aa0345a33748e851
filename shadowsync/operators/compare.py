"""Keyed row comparison of two copies of a table, and what follows from it.

The comparison of one logical table covers every database at once: rows carry
their database in ``db_name`` and pair by ``(database_name, key...)`` in one
full outer join -- a single shuffle per side, planned as a sort-merge join.
Which columns are compared, and how unlike types are aligned first, depends on
the catalogs of each database pair; that plan is metadata (a few rows per
column) and is resolved on the driver into per-database column expressions.

The diff frame has one row per key on either side::

    database_name, <key columns>, status, mismatching_columns,
    incomparable_columns, src struct, tgt struct, fix struct, key_json

``status`` is ``success``, ``conditional_success``, ``missing`` (source only),
``extraneous`` (target only) or ``mismatching``.  NULL equals NULL; there is no
tolerance.  ``src``/``tgt`` hold the compared values as stored, ``fix`` the source's values as the
target would store them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import canonical_json_column, postgres_json_column
from . import catalog as CAT

INT_TYPES = ("int2", "int4", "int8", "oid")
FLOAT_TYPES = ("float4", "float8")
TEXT_TYPES = ("text", "varchar", "char", "name", "bpchar")
JSON_TYPES = ("json", "jsonb")
TS_TYPES = ("timestamp", "timestamptz")
TIME_TYPES = ("time", "timetz")
ADDRESS_TYPES = ("inet", "cidr")


@dataclass
class ColumnPlan:
    name: str
    src_type: str
    tgt_type: str
    src_kind: str = "base"
    tgt_kind: str = "base"

    @property
    def types(self) -> tuple[str, str]:
        """Declared types of both sides; an enum is compared by its label, as text is."""
        return tuple("text" if kind == "enum" else declared.lower()
                     for declared, kind in ((self.src_type, self.src_kind), (self.tgt_type, self.tgt_kind)))


@dataclass
class PairPlan:
    """One verifiable table pair: its key and compared non-key columns."""
    database_name: str
    schema_name: str
    table_name: str
    key: list[str]
    columns: list[ColumnPlan] = field(default_factory=list)
    key_types: dict[str, str] = field(default_factory=dict)


def plan_pairs(catalog: DataFrame, tables: DataFrame | None = None) -> list[PairPlan]:
    """Comparison plans of every verifiable common pair (catalog metadata,
    collected to the driver)."""
    ver = CAT.check_verifiable(catalog, tables).filter("verifiable").collect()
    cols = (CAT.compared_columns(catalog, tables)
            .select(*CAT.PAIR_KEY, "column_name", "s", "t").collect())
    by_pair: dict[tuple, list] = {}
    for r in cols:
        by_pair.setdefault((r.database_name, r.schema_name, r.table_name), []).append(r)
    plans = []
    for v in ver:
        k = (v.database_name, v.schema_name, v.table_name)
        rows = sorted(by_pair.get(k, []), key=lambda r: r.s.ordinal)
        key = list(v.key_columns)
        plan = PairPlan(*k, key=key)
        for r in rows:
            if r.column_name in key:
                plan.key_types[r.column_name] = r.s.sql_type
                continue
            plan.columns.append(ColumnPlan(r.column_name, r.s.sql_type, r.t.sql_type,
                                           r.s.type_kind or "base", r.t.type_kind or "base"))
        plans.append(plan)
    return plans


def comparable_form(c: Column, own: str, other: str) -> Column:
    """A stored value as it is compared, by its declared type and that of the other side.

    Equal values get the same form: an instant is one in any zone, an address equals itself with
    the length of a single host, a time may have closing zeros, and a single-precision number
    counts as its shortest decimal.  Arrays are compared element by element, in order.  Where the
    other side is text, JSON and UUIDs become the text that PostgreSQL prints.  Byte strings, bit
    strings and text are compared as they are.  Values that do not fit their type become NULL."""
    if own.endswith("[]") and other.endswith("[]"):
        if own[:-2] in JSON_TYPES:
            return F.transform(c, lambda x: F.to_json(F.try_parse_json(x)))
        return F.transform(c, lambda x: comparable_form(x, own[:-2], other[:-2]))
    if own in INT_TYPES and other == "bool":
        return c.try_cast("int")
    if own == "bool" and other in INT_TYPES:
        return c.try_cast("int")
    if own in INT_TYPES:
        return c.try_cast("bigint")
    if own == "float4":
        return c.try_cast("float").cast("string").cast("double")
    if own == "float8":
        return c.try_cast("double")
    if own in TS_TYPES:
        return c.try_cast("timestamp")
    if own in TIME_TYPES:
        return F.regexp_replace(c.cast("string"), r"(:[0-9]{2})(?:\.0*|(\.[0-9]*[1-9])0*)(?![0-9])", "$1$2")
    if own in ADDRESS_TYPES:
        return F.regexp_replace(F.lower(c), r"^([0-9.]+)/32$|^([0-9a-f:.]*:[0-9a-f:.]*)/128$", "$1$2")
    if own == "uuid":
        return F.lower(c)
    if own in JSON_TYPES:
        return canonical_json_column(c) if other in JSON_TYPES else postgres_json_column(c)
    return c


def compared_type(own: str) -> str:
    """Spark type of :func:`comparable_form`, to tell whether databases can share a column."""
    if own.endswith("[]"):
        return own
    return {**dict.fromkeys(INT_TYPES, "bigint"), **dict.fromkeys(FLOAT_TYPES, "double"),
            **dict.fromkeys(TS_TYPES, "timestamp"), "bool": "int", "bytea": "binary"}.get(own, "string")


def column_order(plans: list[PairPlan]) -> list[str]:
    """All compared columns, in an order that keeps the source order of every database."""
    after = TopologicalSorter()
    for plan in plans:
        names = [c.name for c in plan.columns]
        for i, name in enumerate(names):
            after.add(name, *names[max(i - 1, 0):i])
    try:
        return list(after.static_order())
    except CycleError:  # databases that disagree: the first that has a column decides
        return list(dict.fromkeys(c.name for plan in plans for c in plan.columns))


def value_text(c: Column, dtype: str) -> Column:
    """Text of a stored value: integers as digits, instants as ISO-8601 UTC
    with six fraction digits, strings unchanged."""
    if dtype == "timestamp":
        return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")),
                             "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def diff_rows(src: DataFrame, tgt: DataFrame, plans: list[PairPlan], db_col: str = "db_name") -> DataFrame:
    """Compare the rows of one logical table across all planned databases.

    ``src``/``tgt`` hold rows of many databases, told apart by ``db_col``.
    Exact copies of a target row count once."""
    if not plans:
        raise ValueError("no verifiable pair to compare")
    key = plans[0].key
    dbs = [p.database_name for p in plans]
    names = column_order(plans)
    src_cols = set(src.columns)
    tgt_cols = set(tgt.columns)
    s_sel = [F.col(db_col).alias("database_name"), *[F.col(k) for k in key]]
    t_sel = list(s_sel)
    raw_s, raw_t, fixes, diffs, incomps = [], [], [], [], []
    for name in names:
        modes = {p.database_name: c.types for p in plans for c in p.columns if c.name == name}
        by_mode: dict[tuple[str, str], list[str]] = {}
        for db, mode in modes.items():
            by_mode.setdefault(mode, []).append(db)
        same_type = len({compared_type(t) for mode in by_mode for t in mode}) == 1
        s_expr, t_expr = None, None
        for (own_s, own_t), mode_dbs in by_mode.items():
            sv = comparable_form(F.col(name), own_s, own_t) if name in src_cols else F.lit(None)
            tv = comparable_form(F.col(name), own_t, own_s) if name in tgt_cols else F.lit(None)
            if not same_type:
                sv, tv = sv.cast("string"), tv.cast("string")
            cond = F.col(db_col).isin(*mode_dbs)
            s_expr = F.when(cond, sv) if s_expr is None else s_expr.when(cond, sv)
            t_expr = F.when(cond, tv) if t_expr is None else t_expr.when(cond, tv)
        compared = F.col("database_name").isin(*modes.keys())
        s_sel.append(s_expr.alias(f"_s_{name}") if s_expr is not None else F.lit(None).alias(f"_s_{name}"))
        t_sel.append(t_expr.alias(f"_t_{name}") if t_expr is not None else F.lit(None).alias(f"_t_{name}"))
        s_raw = F.when(F.col(db_col).isin(*modes.keys()), F.col(name)) if name in src_cols else F.lit(None)
        t_raw = F.when(F.col(db_col).isin(*modes.keys()), F.col(name)) if name in tgt_cols else F.lit(None)
        s_sel.append(s_raw.alias(f"_rs_{name}"))
        t_sel.append(t_raw.alias(f"_rt_{name}"))
        raw_s.append(F.col(f"_rs_{name}").alias(name))
        raw_t.append(F.col(f"_rt_{name}").alias(name))
        reshaped = [db for db, (own, other) in modes.items() if own not in TEXT_TYPES and other in TEXT_TYPES]
        own_form = F.col(f"_rs_{name}")
        fixes.append((F.when(F.col("database_name").isin(*reshaped), F.col(f"_s_{name}").cast("string"))
                      .otherwise(own_form.cast("string")) if reshaped else own_form).alias(name))
        incomp_dbs = [db for db, mode in modes.items() if set(mode) == {"text", "varbit"}]
        both = F.col("_sp") & F.col("_tp")
        if incomp_dbs:
            inc_here = F.col("database_name").isin(*incomp_dbs)
            incomps.append(F.when(both & inc_here & (F.col(f"_rs_{name}").isNotNull()
                                                     | F.col(f"_rt_{name}").isNotNull()), F.lit(name)))
            compared = compared & ~inc_here
        diffs.append(F.when(both & compared & ~F.col(f"_s_{name}").eqNullSafe(F.col(f"_t_{name}")),
                            F.lit(name)))
    s = src.filter(F.col(db_col).isin(*dbs)).select(*s_sel, F.lit(True).alias("_sp"))
    t = (tgt.filter(F.col(db_col).isin(*dbs)).dropDuplicates([db_col, *key])
         .select(*t_sel, F.lit(True).alias("_tp")))
    j = s.join(t, ["database_name", *key], "full_outer")
    j = (j.withColumn("_sp", F.coalesce("_sp", F.lit(False)))
         .withColumn("_tp", F.coalesce("_tp", F.lit(False))))
    not_null = lambda arr: F.filter(arr, lambda x: x.isNotNull())
    j = (j.withColumn("mismatching_columns", not_null(F.array(*diffs)) if diffs else F.array().cast("array<string>"))
         .withColumn("incomparable_columns", not_null(F.array(*incomps)) if incomps
                     else F.array().cast("array<string>")))
    status = (F.when(~F.col("_tp"), "missing").when(~F.col("_sp"), "extraneous")
              .when(F.size("mismatching_columns") > 0, "mismatching")
              .when(F.size("incomparable_columns") > 0, "conditional_success").otherwise("success"))
    j = j.withColumn("status", status)
    j = j.withColumn("mismatching_columns", F.when(F.col("status") == "mismatching", F.col("mismatching_columns"))
                     .otherwise(F.array().cast("array<string>")))
    key_json = F.to_json(F.struct(*[F.col(k) for k in key]))
    return j.select("database_name", *key, "status", "mismatching_columns", "incomparable_columns",
                    F.when(F.col("_sp"), F.struct(*raw_s)).alias("src") if raw_s else F.lit(None).alias("src"),
                    F.when(F.col("_tp"), F.struct(*raw_t)).alias("tgt") if raw_t else F.lit(None).alias("tgt"),
                    F.when(F.col("_sp"), F.struct(*fixes)).alias("fix") if fixes else F.lit(None).alias("fix"),
                    key_json.alias("key_json"))


def missing_rows(diff: DataFrame, key: list[str]) -> DataFrame:
    """Source rows absent from the target, with their compared values."""
    return diff.filter(F.col("status") == "missing").select("database_name", *key, "src.*")


def extraneous_rows(diff: DataFrame, key: list[str]) -> DataFrame:
    """Keys of target rows absent from the source."""
    return diff.filter(F.col("status") == "extraneous").select("database_name", *key)


def mismatched_cells(diff: DataFrame, key: list[str], types: dict[str, str]) -> DataFrame:
    """One row per differing column of a mismatching key, both values as text."""
    m = diff.filter(F.col("status") == "mismatching")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               value_text(F.col(f"src.{c}"), t).alias("source_value"),
                               value_text(F.col(f"tgt.{c}"), t).alias("target_value"))
                      for c, t in types.items()])
    return (m.select("database_name", *key, "mismatching_columns", F.inline(cells))
            .filter(F.array_contains("mismatching_columns", F.col("column_name")))
            .drop("mismatching_columns"))


def incomparable_columns(diff: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Each incomparable column once, with the smallest key where it occurs (in
    the order of the key columns); rows with a real mismatch do not count."""
    return (diff.filter(F.col("status") == "conditional_success")
            .select("database_name", "key_json", F.struct(*key).alias("key"),
                    F.explode("incomparable_columns").alias("column_name"))
            .groupBy("database_name", "column_name")
            .agg(F.min_by("key_json", "key").alias("first_key_json"))
            .select("database_name", F.lit(table_name).alias("table_name"), "column_name", "first_key_json"))


def summarize(diff: DataFrame, group: list[str]) -> DataFrame:
    """Counts of row-comparison outcomes per group."""
    st = F.col("status")
    return (diff.groupBy(*group)
            .agg(F.count_if(st == "success").alias("success"),
                 F.count_if(st == "conditional_success").alias("conditional_success"),
                 F.count_if(st == "missing").alias("missing"),
                 F.count_if(st == "mismatching").alias("mismatching"),
                 F.sum(F.size("mismatching_columns")).cast("bigint").alias("column_mismatch"),
                 F.count_if(st == "extraneous").alias("extraneous"))
            .withColumn("verified", F.col("success") + F.col("conditional_success") + F.col("missing")
                        + F.col("mismatching")))


# ------------------------------------------------------------------ sharding

def shard_bounds(truth: DataFrame, key: str, n: int, db_col: str = "db_name") -> DataFrame:
    """Equal-width ranges of the first key column per database: ``step =
    max((max - min) div n, 1)``; one shard when min equals max."""
    return (truth.groupBy(F.col(db_col).alias("database_name"))
            .agg(F.min(key).alias("_min"), F.max(key).alias("_max"))
            .withColumn("n_shards", F.when(F.col("_min") == F.col("_max"), 1).otherwise(n))
            .withColumn("step", F.greatest(F.expr(f"(_max - _min) div {n}"), F.lit(1).cast("bigint"))))


def shard_of(c: Column) -> Column:
    """Shard of a key value given ``_min``, ``step`` and ``n_shards`` columns."""
    raw = F.call_function("div", c.cast("decimal(38,0)") - F.col("_min"), F.col("step"))
    return F.least(F.greatest(raw, F.lit(0)), F.col("n_shards") - 1).cast("int")


def shard_by_key(truth: DataFrame, key: str, n: int = 8, db_col: str = "db_name") -> DataFrame:
    """Rows per equal-width shard of ``key`` per database, with the bounds."""
    b = shard_bounds(truth, key, n, db_col)
    shards = (b.select("database_name", "_min", "step", "n_shards",
                       F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard"))
              .withColumn("lower_bound", F.when(F.col("shard") > 0, F.col("_min") + F.col("shard") * F.col("step")))
              .withColumn("upper_bound", F.when(F.col("shard") < F.col("n_shards") - 1,
                                                F.col("_min") + (F.col("shard") + 1) * F.col("step"))))
    counts = (truth.select(F.col(db_col).alias("database_name"), F.col(key))
              .join(F.broadcast(b), "database_name")
              .groupBy("database_name", shard_of(F.col(key)).alias("shard"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return (shards.join(counts, ["database_name", "shard"], "left")
            .select("database_name", F.col("shard").cast("int").alias("shard"),
                    F.col("lower_bound").cast("bigint").alias("lower_bound"),
                    F.col("upper_bound").cast("bigint").alias("upper_bound"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def summarize_by_shard(diff: DataFrame, truth: DataFrame, key: str, n: int = 8,
                       db_col: str = "db_name") -> DataFrame:
    """Outcome counts per database and key shard (all shards listed)."""
    b = shard_bounds(truth, key, n, db_col)
    with_shard = (diff.join(F.broadcast(b), "database_name")
                  .withColumn("shard", shard_of(F.col(key))))
    counts = summarize(with_shard, ["database_name", "shard"])
    shards = b.select("database_name", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard"))
    out = shards.join(counts, ["database_name", "shard"], "left")
    cols = ["verified", "success", "conditional_success", "missing", "mismatching", "column_mismatch", "extraneous"]
    return out.select("database_name", F.col("shard").cast("int").alias("shard"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def uuid_number(c: Column) -> Column:
    """A UUID as the unsigned integer of its first 64 bits, which sorts as its text does."""
    return F.conv(F.substring(F.replace(F.lower(c), F.lit("-"), F.lit("")), 1, 16), 16, 10).cast("decimal(20,0)")


def number_uuid(c: Column) -> Column:
    """The smallest UUID with these first 64 bits."""
    digits = F.lpad(F.lower(F.conv(c.cast("decimal(20,0)").cast("string"), 10, 16)), 16, "0")
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})$", "$1-$2-$3-0000-000000000000")


def shard_by_value(keys: DataFrame, n: int = 8) -> DataFrame:
    """Keys per equal-width range of ``value``, a double or a whole decimal, for each ``database_name``.

    As in :func:`shard_bounds`, a step is at least 1, and there is one shard if all keys are equal.
    Null keys are left out and repeated ones count.  ``lower`` is NULL for the first shard.  A
    shard without keys has no rows but is listed."""
    keys = keys.filter(F.col("value").isNotNull())
    kind = keys.schema["value"].dataType
    whole = kind.typeName() == "decimal"
    width = (F.col("_max") - F.col("_min")) / n
    bounds = (keys.groupBy("database_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
              .withColumn("step", F.greatest(F.floor(width) if whole else width, F.lit(1)))
              .withColumn("last", F.when(F.col("_min") == F.col("_max"), 0).otherwise(n - 1))
              .withColumn("lowers", F.transform(F.sequence(F.lit(0), "last"), lambda i: (F.col("_min") + i * F.col("step")).cast("decimal(38,0)" if whole else kind))))
    shard = F.greatest(F.size(F.filter("lowers", lambda low: low <= F.col("value"))) - 1, F.lit(0))
    rows = (keys.join(F.broadcast(bounds.select("database_name", "lowers")), "database_name")
            .groupBy("database_name", shard.alias("shard")).agg(F.count(F.lit(1)).alias("rows")))
    return (bounds.select("database_name", F.posexplode("lowers").alias("shard", "lower")).join(rows, ["database_name", "shard"], "left")
            .select("database_name", "shard", F.when(F.col("shard") > 0, F.col("lower")).alias("lower"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


# ------------------------------------------------------------------ repair

def repair_target(tgt: DataFrame, diff: DataFrame, key: list[str], db_col: str = "db_name"
                  ) -> tuple[DataFrame, DataFrame]:
    """Make the target equal to the source on the compared columns.

    Missing keys are inserted with the source values in the target's form (other columns NULL),
    mismatching keys get only their differing columns set, extraneous keys
    are deleted.  Returns ``(repaired_target, actions)``."""
    bad = diff.filter(F.col("status").isin("missing", "mismatching", "extraneous"))
    actions = bad.select(
        "database_name", *key,
        F.when(F.col("status") == "missing", "insert").when(F.col("status") == "mismatching", "update")
        .otherwise("delete").alias("action"),
        F.when(F.col("status") == "mismatching", F.col("mismatching_columns"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    src_fields = diff.schema["fix"].dataType.fieldNames() if diff.schema["fix"].dataType.typeName() == "struct" else []
    t = tgt.withColumnRenamed(db_col, "database_name")
    fixes = bad.filter(F.col("status") != "missing").select(
        "database_name", *key, F.col("status").alias("_status"), F.col("mismatching_columns").alias("_mism"),
        F.col("fix").alias("_fix"))
    j = t.join(fixes, ["database_name", *key], "left").filter(
        F.coalesce(F.col("_status"), F.lit("")) != "extraneous")
    out_cols = []
    for c in t.columns:
        if c in src_fields:
            upd = F.array_contains(F.coalesce("_mism", F.array().cast("array<string>")), c)
            out_cols.append(F.when(upd, F.col(f"_fix.{c}").cast(t.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    updated = j.select(*out_cols)
    inserts = diff.filter(F.col("status") == "missing").select(
        *[(F.col(c) if c == "database_name" or c in key else
           F.col(f"fix.{c}").cast(t.schema[c].dataType) if c in src_fields else F.lit(None).cast(t.schema[c].dataType))
          .alias(c) for c in t.columns])
    repaired = updated.unionByName(inserts).withColumnRenamed("database_name", db_col)
    return repaired, actions
