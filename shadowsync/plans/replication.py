"""Replication jobs: landed deliveries -> admitted changes -> shadow tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..operators import apply as A
from ..operators import config as C
from ..operators import feed as FD
from ..operators import progress as P
from ..session import ensure_checkpoint_dir
from ..sources.changefeed import read_changefeed
from ..sources.tables import Tables
from .store import TableStore

ORDERS_TYPED = {
    "id": "bigint", "customer_id": "bigint", "order_number": "string", "status": "string",
    "created_at": "timestamp", "paid_at": "timestamp", "total_cents": "double",
    "shipping_country": "string",
}
ORDER_ITEMS_TYPED = {
    "order_id": "bigint", "line_no": "bigint", "product_id": "bigint", "quantity": "bigint",
    "unit_price_cents": "bigint", "discount_cents": "bigint", "gift_note": "string",
}

# Commit times used by the point-in-time and catch-up jobs (UTC nanoseconds).
AS_OF_HLC = "1794182400000000000.0000000000"      # 2026-11-09 00:00
BOOTSTRAP_CURSOR = "1794787200000000000.0000000000"  # 2026-11-16 00:00


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/shadowsync/{job}/{uuid.uuid4().hex}"


def publish_run(spark: SparkSession, job: str, tables: dict[str, DataFrame],
                partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write the tables of one run of ``job`` to a fresh store that shows all of them or none, and read them back."""
    manifest = TableStore(spark, run_folder(spark, job)).publish(tables, {}, partition_by)
    # The declared schema keeps partition values as text: a mapping may be named 007.
    return {name: spark.read.schema(df.schema).parquet(manifest["tables"][name]).select(*df.columns) for name, df in tables.items()}


def materialized(df: DataFrame) -> DataFrame:
    """Persist a decoded frame so that filters on its derived columns do not
    re-evaluate the decoding (the optimizer would otherwise substitute the
    decoding expressions into each pushed-down filter)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def decoded(spark: SparkSession, tables_dir: str, raw_events: bool = False) -> DataFrame:
    """Distinct landed requests, decoded against the mapping configuration; with ``raw_events``, also
    the row images of the events as they were sent."""
    t = Tables(spark, tables_dir)
    requests = FD.decode(read_changefeed(spark, tables_dir), t["mapping_tables"], t["catalog_columns"])
    return materialized(requests if raw_events else FD.without_raw_events(requests))


def decoded_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed requests with body checks and event decoding only."""
    requests = FD.decode(read_changefeed(spark, tables_dir)).drop("payload")
    return materialized(requests)


def feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.changes(decoded(spark, tables_dir))


# ------------------------------------------------------------------ decode views

def read_changefeed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_changefeed(spark, tables_dir)


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.classify_requests(decoded_bodies(spark, tables_dir))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.decode_events(decoded_bodies(spark, tables_dir))


def resolve_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.resolve_source(decoded_bodies(spark, tables_dir))


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.route_events(decoded(spark, tables_dir))


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.normalize_keys(decoded(spark, tables_dir))


def project_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.project_typed_rows(decoded(spark, tables_dir), "order_items", ORDER_ITEMS_TYPED)


def admit_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every delivery.  Writes the outcomes, the events of accepted deliveries with their
    position, and the rejected deliveries with their first error."""
    dec = decoded(spark, tables_dir)
    return publish_run(spark, "admit_batches", {"requests": FD.admit_batches(dec), "events": FD.changes(dec),
                                                "dead_letters": FD.dead_letters(dec)})["requests"]


def dead_letter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.dead_letter_report(decoded(spark, tables_dir))


def profile_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.profile_feed(decoded_bodies(spark, tables_dir))


def audit_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.audit_redeliveries(read_changefeed(spark, tables_dir))


def received_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.received_watermarks(decoded(spark, tables_dir))


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_metrics(decoded(spark, tables_dir))


def table_apply_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_apply_metrics(decoded(spark, tables_dir))


def validate_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.validate_mappings(t["mapping_tables"], t["catalog_columns"])


# ------------------------------------------------------------------ collapse and apply

def _narrow(changes: DataFrame) -> DataFrame:
    return changes.select(*A.KEY, "request_seq", "pos", "op", "hlc")


def collapse_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = A.collapse_changes(_narrow(feed_changes(spark, tables_dir)), "arrival")
    return c.select(*A.KEY, "op", "request_seq", "pos")


def collapse_changes_by_hlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last change of every key by commit time.  Changes without one are written to a table of rejects."""
    changes = feed_changes(spark, tables_dir)
    last = A.collapse_changes(_narrow(changes), "hlc").select(*A.KEY, "op", "hlc", "request_seq", "pos")
    rejects = A.changes_without_hlc(changes).select(*A.KEY, "op", "request_seq", "pos", "row_json", F.lit("no_commit_time").alias("error"))
    return publish_run(spark, "collapse_changes_by_hlc", {"changes": last, "rejects": rejects})["changes"]


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = feed_changes(spark, tables_dir).filter(F.col("dest_table") == "orders")
    shadow = A.merge_into_shadow(None, A.collapse_changes(ch, "arrival")).select("mapping_id", *A.typed_columns("values", ORDERS_TYPED))
    return publish_run(spark, "apply_changes", {"orders": shadow}, {"orders": ["mapping_id"]})["orders"]


def state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = feed_changes(spark, tables_dir).filter(F.col("dest_table") == "orders")
    st = A.state_as_of(ch, AS_OF_HLC)
    return st.select("mapping_id", *A.typed_columns("values", ORDERS_TYPED), "hlc")


def stale_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.stale_replays(feed_changes(spark, tables_dir))


def order_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    depths = A.table_depths(t["mapping_tables"], t["catalog_constraints"])
    return A.order_mutations(A.collapse_changes(_narrow(feed_changes(spark, tables_dir))), depths)


def append_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines appended as a keyless log: every admitted upsert is kept,
    repeated deliveries included; deletes are returned as rejects alongside."""
    ch = feed_changes(spark, tables_dir).filter(F.col("dest_table") == "order_items")
    log, rejects = A.append_keyless(None, ch)
    return (log.select("mapping_id", "dest_table", "request_seq", "pos", "row_json",
                       F.lit(None).cast("string").alias("error"))
            .unionByName(rejects.select("mapping_id", "dest_table", "request_seq", "pos", "row_json", "error")))


# ------------------------------------------------------------------ batch replication

# Hash buckets of the collapsed state; a run rewrites only the buckets its
# changes touch.
STATE_BUCKETS = 64


def replicate(spark: SparkSession, requests: DataFrame, mapping_tables: DataFrame,
              catalog_columns: DataFrame, store_root: str, meta: dict | None = None,
              buckets: int = STATE_BUCKETS) -> dict:
    """Fold landed requests into the shadow tables of a store.

    The store keeps the collapsed state of every key (deletes as tombstones),
    the request ids already applied, the dead letters and the watermark
    requests.  Requests already applied are skipped and the new changes are
    collapsed together with the stored state of the keys' hash buckets, so any
    split of the feed into runs -- in any order, repeated or not -- gives the
    same shadows, and a run rewrites only the buckets it touches."""
    C.require_valid_mappings(mapping_tables, catalog_columns)
    store = TableStore(spark, store_root)
    version, token, prior = store.begin()
    applied = store.read(prior, "applied")
    new = requests if applied is None else requests.join(applied.select("request_seq"), "request_seq", "left_anti")
    dec = materialized(FD.without_raw_events(FD.decode(new, mapping_tables, catalog_columns)))
    try:
        if dec.isEmpty():
            return prior or {}
        cols = [*A.KEY, "request_seq", "pos", "op", "hlc", "row_json", "values"]
        bucket = F.pmod(F.xxhash64(*A.KEY), F.lit(buckets)).cast("int")
        changes = FD.changes(dec).select(*cols).withColumn("bucket", bucket).persist(StorageLevel.MEMORY_AND_DISK)
        touched = sorted(r.bucket for r in changes.select("bucket").distinct().collect())
        parts = dict((prior or {}).get("state_buckets", {}))
        old_paths = [parts[str(b)] for b in touched if str(b) in parts]
        if old_paths:
            old = spark.read.parquet(*old_paths).select(*cols).withColumn("bucket", bucket)
            changes = changes.unionByName(old)
        state = A.collapse_changes(changes, "arrival").select(*cols).withColumn("bucket", bucket)
        state_path = store.path("state", version, token)
        state.write.mode("errorifexists").partitionBy("bucket").parquet(state_path)
        for b in touched:
            parts[str(b)] = f"{state_path}/bucket={b}"
        tables = {
            "dead_letters": FD.dead_letters(dec),
            "watermark_requests": (dec.filter((F.col("kind") == "resolved") & F.col("spec_tables").isNotNull())
                                   .select("request_seq", "mapping_id", "resolved")),
            "applied": dec.select("request_seq", "mapping_id", "outcome"),
        }
        # Append-only tables: each version adds a folder of its new rows.
        paths = {}
        for name, df in tables.items():
            folder = store.path(name, version, token)
            df.write.mode("errorifexists").parquet(folder)
            paths[name] = list((prior or {}).get("tables", {}).get(name, [])) + [folder]
        changes.unpersist()
        return store.commit(version, token, paths, {**(meta or {}), "state_buckets": parts})
    finally:
        dec.unpersist()


def stored_shadow(spark: SparkSession, manifest: dict) -> DataFrame:
    """Shadow rows of a published store version."""
    paths = list(manifest["state_buckets"].values())
    state = spark.read.parquet(*paths)
    return state.filter(F.col("op") == "upsert").select(*A.KEY, "row_json", "values")


def stored_watermarks(spark: SparkSession, manifest: dict, withhold_after_reject: bool = False) -> DataFrame:
    """Received watermarks of a published store version.  With
    ``withhold_after_reject``, a mapping's watermarks from its first dead
    letter on are not counted (rejected deliveries are never sent again)."""
    wm = spark.read.parquet(*manifest["tables"]["watermark_requests"]).withColumn("_v", P.watermark_value())
    if withhold_after_reject:
        first_bad = (spark.read.parquet(*manifest["tables"]["dead_letters"]).groupBy("mapping_id")
                     .agg(F.min("request_seq").alias("_first_bad")))
        wm = (wm.join(first_bad, "mapping_id", "left")
              .filter(F.col("_first_bad").isNull() | (F.col("request_seq") < F.col("_first_bad"))))
    return (wm.groupBy("mapping_id")
            .agg(F.max("_v").alias("received_watermark"), F.count("_v").alias("valid_watermarks"),
                 F.count_if(F.col("_v").isNull()).alias("invalid_watermarks"),
                 F.max(F.when(F.col("_v").isNotNull(), F.col("request_seq"))).alias("last_seq")))


def replicate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "replicate_feed")
    manifest = replicate(spark, read_changefeed(spark, tables_dir), t["mapping_tables"],
                         t["catalog_columns"], root)
    shadows = stored_shadow(spark, manifest).select(*A.KEY, "row_json")
    # One folder for each mapping and destination table, published with the watermarks they stand for.
    manifest = TableStore(spark, root).publish(
        {"shadows": shadows, "watermarks": stored_watermarks(spark, manifest)}, {"state_buckets": manifest["state_buckets"]},
        {"shadows": ["mapping_id", "dest_table"]}, carry=manifest["tables"])
    return spark.read.schema(shadows.schema).parquet(manifest["tables"]["shadows"]).select(*shadows.columns)


# ------------------------------------------------------------------ SQL statements of the same results

# Distinct landed deliveries.
READ_CHANGEFEED_SQL = """
SELECT DISTINCT request_seq, mapping_id, received_at, body FROM feed_requests
"""

# Attempts of byte-identical bodies per mapping.
AUDIT_REDELIVERIES_SQL = """
WITH r AS (SELECT DISTINCT request_seq, mapping_id, body FROM feed_requests),
g AS (
  SELECT request_seq, mapping_id, sha256(body) AS body_sha256,
         CAST(row_number() OVER (PARTITION BY mapping_id, body ORDER BY request_seq) AS INTEGER) AS attempt,
         CAST(count(*) OVER (PARTITION BY mapping_id, body) AS INTEGER) AS attempts,
         min(request_seq) OVER (PARTITION BY mapping_id, body) AS first_seq
  FROM r)
SELECT * FROM g WHERE attempts >= 2
"""

# First problem of each mapping row against the target catalog.
VALIDATE_MAPPINGS_SQL = """
WITH m AS (SELECT DISTINCT * FROM mapping_tables),
dbs AS (SELECT mapping_id, count(DISTINCT source_database) + count(DISTINCT dest_database) AS n FROM m
        GROUP BY mapping_id),
dup AS (SELECT mapping_id, source_schema, source_table, count(*) AS n FROM m GROUP BY ALL),
tabs AS (SELECT DISTINCT database_name, schema_name, table_name FROM catalog_columns WHERE side = 'target'),
own AS (SELECT dest_database, dest_schema, dest_table, count(DISTINCT mapping_id) AS n FROM m GROUP BY ALL)
SELECT m.mapping_id, m.source_table, m.dest_table,
       CASE WHEN dbs.n > 2 THEN 'conflicting_mapping'
            WHEN dup.n > 1 THEN 'duplicate_table'
            WHEN tabs.table_name IS NULL THEN 'missing_destination_table'
            WHEN own.n > 1 THEN 'shared_destination' END AS problem
FROM m JOIN dbs USING (mapping_id)
JOIN dup USING (mapping_id, source_schema, source_table)
JOIN own USING (dest_database, dest_schema, dest_table)
LEFT JOIN tabs ON tabs.database_name = m.dest_database AND tabs.schema_name = m.dest_schema
              AND tabs.table_name = m.dest_table
"""

# Highest valid resolved watermark per known mapping, with valid and invalid counts.
RECEIVED_WATERMARKS_SQL = """
WITH r AS (
  SELECT DISTINCT request_seq, mapping_id, body FROM feed_requests
  WHERE mapping_id IN (SELECT mapping_id FROM mapping_tables)),
j AS (
  SELECT request_seq, mapping_id, CAST(body AS JSON) AS v FROM r
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
res AS (
  SELECT request_seq, mapping_id, trim(v->>'resolved') AS t FROM j
  WHERE json_type(v->'resolved') = 'VARCHAR' AND trim(v->>'resolved') <> ''),
w AS (
  SELECT request_seq, mapping_id,
         CASE WHEN regexp_full_match(t, '[0-9]+\\.[0-9]{1,10}') THEN CAST(t AS DECIMAL(38, 10)) END AS wm
  FROM res)
SELECT mapping_id, max(wm) AS received_watermark, count(wm) AS valid_watermarks,
       count(*) FILTER (WHERE wm IS NULL) AS invalid_watermarks,
       max(request_seq) FILTER (WHERE wm IS NOT NULL) AS last_seq
FROM w GROUP BY mapping_id
"""

# Kind of each distinct request and the first failing body check.
CLASSIFY_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_seq, mapping_id, body FROM feed_requests),
j AS (SELECT request_seq, mapping_id, json_valid(body) AS ok,
             CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS v FROM r),
c AS (
  SELECT request_seq, mapping_id,
    CASE WHEN NOT ok THEN 'invalid_json'
         WHEN json_type(v) <> 'OBJECT' THEN 'not_object'
         WHEN (v->'resolved') IS NOT NULL AND (json_type(v->'resolved') <> 'VARCHAR'
              OR trim(v->>'resolved') = '') THEN 'bad_resolved'
         WHEN (v->'resolved') IS NOT NULL THEN NULL
         WHEN (v->'payload') IS NULL THEN 'no_payload'
         WHEN json_type(v->'payload') <> 'ARRAY' THEN 'payload_not_array'
         WHEN (v->'length') IS NULL OR json_type(v->'length') NOT IN ('UBIGINT', 'BIGINT')
              OR CAST(v->>'length' AS HUGEINT) < 0 THEN 'bad_length'
         WHEN CAST(v->>'length' AS HUGEINT) <> json_array_length(v->'payload') THEN 'length_mismatch'
         WHEN json_array_length(v->'payload') = 0 THEN 'empty_payload' END AS reason,
    v
  FROM j)
SELECT request_seq, mapping_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN (v->'resolved') IS NOT NULL THEN 'resolved'
            ELSE 'row_batch' END AS kind,
       reason,
       CASE WHEN reason IS NULL AND (v->'resolved') IS NOT NULL THEN trim(v->>'resolved') END AS resolved,
       CASE WHEN reason IS NULL AND (v->'resolved') IS NULL
            THEN CAST(json_array_length(v->'payload') AS INTEGER) END AS n_events
FROM c
"""

# Events of row batches per mapping, resolved topic and event kind.
PROFILE_FEED_SQL = f"""
WITH c AS ({CLASSIFY_REQUESTS_SQL}),
r AS (SELECT DISTINCT f.request_seq, f.mapping_id, CAST(f.body AS JSON) AS v
      FROM feed_requests f JOIN c ON f.request_seq = c.request_seq AND c.kind = 'row_batch'),
e AS (SELECT request_seq, mapping_id, unnest(range(CAST(json_array_length(v->'payload') AS BIGINT))) AS pos, v FROM r),
ev AS (SELECT request_seq, mapping_id, CAST(pos AS INTEGER) AS pos,
              json_extract(v, '$.payload[' || pos || ']') AS x FROM e),
f AS (
  SELECT *, json_type(x) = 'OBJECT' AS isobj,
         CASE WHEN json_type(x->'op') = 'VARCHAR' THEN trim(x->>'op') END AS op,
         json_type(x->'after') AS a_t, json_type(x->'before') AS b_t,
         (x->'source') IS NOT NULL AS has_src,
         CASE WHEN json_type(x->'source') = 'OBJECT'
                   AND json_type(x->'source'->'database_name') = 'VARCHAR'
                   AND json_type(x->'source'->'schema_name') = 'VARCHAR'
                   AND json_type(x->'source'->'table_name') = 'VARCHAR'
                   AND trim(x->'source'->>'database_name') <> '' AND trim(x->'source'->>'schema_name') <> ''
                   AND trim(x->'source'->>'table_name') <> ''
              THEN [trim(x->'source'->>'database_name'), trim(x->'source'->>'schema_name'),
                    trim(x->'source'->>'table_name')] END AS src_parts,
         CASE WHEN json_type(x->'topic') = 'VARCHAR' THEN trim(x->>'topic') END AS topic_text
  FROM ev),
g AS (
  SELECT *,
    CASE WHEN NOT isobj THEN NULL
         WHEN has_src THEN src_parts
         WHEN topic_text IS NULL OR topic_text = '' THEN NULL
         WHEN regexp_matches(topic_text, '^[^.]+[.][^.]+[.].+$')
         THEN [trim(regexp_extract(topic_text, '^([^.]*)[.]([^.]*)[.](.*)$', 1)),
               trim(regexp_extract(topic_text, '^([^.]*)[.]([^.]*)[.](.*)$', 2)),
               trim(regexp_extract(topic_text, '^([^.]*)[.]([^.]*)[.](.*)$', 3))] END AS parts
  FROM f),
h AS (
  SELECT *,
    CASE WHEN parts IS NULL THEN NULL ELSE concat_ws('.', parts[1],
      CASE WHEN length(parts[2]) >= 2 AND starts_with(parts[2], '"') AND ends_with(parts[2], '"')
           THEN replace(parts[2][2:-2], '""', '"') ELSE parts[2] END,
      CASE WHEN length(parts[3]) >= 2 AND starts_with(parts[3], '"') AND ends_with(parts[3], '"')
           THEN replace(parts[3][2:-2], '""', '"') ELSE parts[3] END) END AS topic,
    CASE WHEN op IS NOT NULL AND op <> '' THEN op
         WHEN NOT isobj THEN 'unknown'
         WHEN a_t = 'NULL' THEN 'delete'
         WHEN a_t = 'OBJECT' AND b_t = 'OBJECT' THEN 'update'
         WHEN a_t = 'OBJECT' AND (b_t IS NULL OR b_t = 'NULL') THEN 'create_or_update'
         ELSE 'unknown' END AS event_kind
  FROM g)
SELECT mapping_id, topic, event_kind, count(*) AS events, count(DISTINCT request_seq) AS requests,
       arg_min(request_seq, (request_seq, pos)) AS first_seq, CAST(arg_min(pos, (request_seq, pos)) AS INTEGER) AS first_pos
FROM h GROUP BY mapping_id, topic, event_kind
"""
