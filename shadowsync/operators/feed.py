"""Decoding landed change-feed deliveries.

A delivery (one row of ``requests``) is either a resolved watermark or a batch
of row events.  Everything about one delivery -- body checks, event decoding,
source resolution, routing to a destination table, key normalisation and
typing of the row images -- depends only on that delivery and on the small
mapping configuration.  So the whole decode is a *narrow* transformation: the
configuration is broadcast (its size is bounded by the number of mapped tables
and their columns), each body is parsed once into a VARIANT, and per-event
work runs in higher-order functions over the payload array.  Nothing shuffles
until a caller groups events by destination key.

The decoded frame has one row per request and an ``evs`` array with one struct
per event; the public functions below project or explode it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import sql as S
from ..functions.json_text import written_keys_column

# Check order of request bodies; the first failing check is the reason.
BODY_REASONS = ("invalid_json", "not_object", "bad_resolved", "no_payload",
                "payload_not_array", "bad_length", "length_mismatch", "empty_payload")

# Ops that upsert a row (create, update, read during an initial scan) or delete it.
UPSERT_OPS = ("c", "u", "r")
DELETE_OPS = ("d",)

# Largest number of mapped tables/columns broadcast without a further check.
MAX_SPEC_ROWS = 100_000


def _e(sql: str) -> Column:
    return F.expr(sql)


# ---------------------------------------------------------------- configuration

def destination_columns(catalog_columns: DataFrame, side: str = "target") -> DataFrame:
    """One row per table of ``side``: ordered column specs and key columns."""
    cols = catalog_columns.filter(F.col("side") == side)
    spec = F.struct(
        F.col("ordinal"), F.col("column_name").alias("name"),
        _e(S.family_sql("sql_type", "type_kind")).alias("fam"),
        _e(S.int_lo_sql("sql_type")).alias("lo"), _e(S.int_hi_sql("sql_type")).alias("hi"),
        F.coalesce(F.col("not_null"), F.lit(False)).alias("not_null"),
        F.col("pk_position"), F.col("generated_expr").alias("generated"),
        F.col("sql_type"), F.col("type_kind"))
    return (cols.groupBy("database_name", "schema_name", "table_name")
            .agg(F.array_sort(F.collect_set(spec)).alias("cols"),
                 F.array_sort(F.collect_set(F.when(F.col("pk_position").isNotNull(),
                                                   F.struct("pk_position", "column_name"))))
                 .alias("_pk"))
            .withColumn("keycols", F.transform("_pk", lambda x: x["column_name"]))
            .drop("_pk"))


def mapping_specs(mapping_tables: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """One row per mapping: its source database and its mapped tables, each
    with the destination columns and key from the target catalog."""
    mt = mapping_tables.dropDuplicates()
    dc = destination_columns(catalog_columns)
    j = mt.join(dc, (mt.dest_database == dc.database_name) & (mt.dest_schema == dc.schema_name)
                & (mt.dest_table == dc.table_name), "left")
    table = F.struct("table_order", "source_schema", "source_table", "dest_database",
                     "dest_schema", "dest_table",
                     F.coalesce("cols", F.array().cast(dc.schema["cols"].dataType)).alias("cols"),
                     F.coalesce("keycols", F.array().cast("array<string>")).alias("keycols"))
    return (j.groupBy("mapping_id")
            .agg(F.min("source_database").alias("spec_source_database"),
                 F.array_sort(F.collect_list(table)).alias("spec_tables")))


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_SPEC_ROWS) -> DataFrame:
    """Broadcast a configuration-sized frame after checking its size; larger
    frames are left to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


# ---------------------------------------------------------------- request bodies

def parse_requests(requests: DataFrame) -> DataFrame:
    """Classify each body; adds ``kind``, ``reason``, ``resolved``,
    ``n_events`` and ``payload`` (array<variant>, for row batches).

    Taking a VARIANT out of another copies all that it holds, so events are copied once, into ``payload``."""
    ws_first = r"regexp_extract(body, '^[ \\t\\n\\r]*(.)', 1)"
    df = (requests
          .withColumn("_h", F.sha2("body", 256))
          .withColumn("_w", _e("try_parse_json(concat('[', body, ',\"', _h, '\"]'))"))
          .withColumn("_valid", _e("coalesce(try_variant_get(_w, '$[1]', 'string') = _h "
                                   "AND try_variant_get(_w, '$[2]', 'variant') IS NULL, false)"))
          .withColumn("_isobj", _e(f"_valid AND {ws_first} = '{{'"))
          .withColumn("_res", _e("CASE WHEN _valid THEN try_variant_get(_w, '$[0].resolved', 'variant') END"))
          .withColumn("_res_txt", _e(S.trim(S.vstr("_res"))))
          .withColumn("payload", _e("CASE WHEN _valid THEN try_variant_get(_w, '$[0].payload', 'array<variant>') END"))
          .withColumn("_len", _e("CASE WHEN _valid THEN try_variant_get(_w, '$[0].length', 'variant') END")))
    len_ok = f"({S.is_json_int('_len')} AND variant_get(_len, '$', 'bigint') >= 0)"
    reason = (
        "CASE WHEN NOT _valid THEN 'invalid_json' "
        "WHEN NOT _isobj THEN 'not_object' "
        "WHEN _res IS NOT NULL AND (_res_txt IS NULL OR _res_txt = '') THEN 'bad_resolved' "
        "WHEN _res IS NOT NULL THEN NULL "
        "WHEN payload IS NULL AND try_variant_get(_w, '$[0].payload', 'variant') IS NULL THEN 'no_payload' "
        "WHEN payload IS NULL THEN 'payload_not_array' "
        f"WHEN NOT coalesce({len_ok}, false) THEN 'bad_length' "
        "WHEN variant_get(_len, '$', 'bigint') <> size(payload) THEN 'length_mismatch' "
        "WHEN size(payload) = 0 THEN 'empty_payload' END")
    return (df.withColumn("reason", _e(reason))
            .withColumn("kind", _e("CASE WHEN reason IS NOT NULL THEN 'rejected' "
                                   "WHEN _res IS NOT NULL THEN 'resolved' ELSE 'row_batch' END"))
            .withColumn("resolved", _e("CASE WHEN kind = 'resolved' THEN _res_txt END"))
            .withColumn("n_events", _e("CASE WHEN kind = 'row_batch' THEN size(payload) END"))
            .withColumn("payload", _e("CASE WHEN kind = 'row_batch' THEN payload END"))
            .drop("_h", "_w", "_valid", "_isobj", "_res", "_res_txt", "_len"))


# ---------------------------------------------------------------- events

def _stage_fields() -> str:
    def field(path: str) -> str:
        return f"try_variant_get(ev, '$.{path}', 'variant')"
    return ("transform(payload, (ev, i) -> named_struct("
            f"'pos', i, 'ev', ev, 'src', {field('source')}, 'db', {field('source.database_name')}, "
            f"'schema', {field('source.schema_name')}, 'table', {field('source.table_name')}, "
            f"'hlc', {field('source.ts_hlc')}, 'topic', {field('topic')}, 'op', {field('op')}, "
            f"'key', {field('key')}, 'after', {field('after')}))")


def _stage_texts() -> str:
    def text(v: str) -> str:
        return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END"
    # Only an object has fields, so most events need no look at all that they hold.
    isobj = ("a.src IS NOT NULL OR a.after IS NOT NULL OR a.key IS NOT NULL OR a.topic IS NOT NULL "
             "OR a.op IS NOT NULL OR coalesce(startswith(schema_of_variant(a.ev), 'OBJECT'), false)")
    after_kind = ("CASE WHEN a.after IS NULL THEN NULL WHEN is_variant_null(a.after) THEN 'VOID' "
                  "WHEN startswith(schema_of_variant(a.after), 'OBJECT') THEN 'OBJECT' ELSE 'OTHER' END")
    return ("transform(evs, a -> named_struct("
            f"'pos', a.pos, 'isobj', {isobj}, 'has_src', a.src IS NOT NULL, "
            f"'db', {text('a.db')}, 'schema', {text('a.schema')}, 'table', {text('a.table')}, "
            f"'hlc', {text('a.hlc')}, 'topic', CASE WHEN a.src IS NULL THEN {text('a.topic')} END, 'op', {text('a.op')}, "
            f"'key', a.key, 'after', a.after, 'after_kind', {after_kind}, 'ev', a.ev))")


def _stage_names() -> str:
    t = S.trim_text
    return ("transform(evs, a -> named_struct("
            "'pos', a.pos, 'isobj', a.isobj, 'has_src', a.has_src, 'hlc', a.hlc, 'key', a.key, "
            "'after', a.after, 'after_kind', a.after_kind, 'ev', a.ev, "
            f"'s_db', {t('a.db')}, 's_schema', {t('a.schema')}, 's_table', {t('a.table')}, 'op', {t('a.op')}, "
            f"'t_text', {t('a.topic')}, 't_parts', CASE WHEN NOT a.has_src THEN split({t('a.topic')}, '[.]', 3) END))")


def _stage_decide() -> str:
    k = S.vkind
    src_err = ("CASE WHEN NOT b.isobj THEN NULL "
               "WHEN b.has_src THEN CASE WHEN coalesce(b.s_db, '') = '' OR coalesce(b.s_schema, '') = '' "
               "OR coalesce(b.s_table, '') = '' THEN 'bad_source' END "
               "WHEN b.t_text IS NULL OR b.t_text = '' THEN 'no_source' "
               "WHEN size(b.t_parts) < 3 OR exists(b.t_parts, p -> p = '') THEN 'bad_topic' END")
    db = f"CASE WHEN b.has_src THEN b.s_db ELSE {S.trim('try_element_at(b.t_parts, 1)')} END"
    sch = f"CASE WHEN b.has_src THEN b.s_schema ELSE {S.trim('try_element_at(b.t_parts, 2)')} END"
    tbl = f"CASE WHEN b.has_src THEN b.s_table ELSE {S.trim('try_element_at(b.t_parts, 3)')} END"
    op_kind = (f"CASE WHEN b.op IN ({', '.join(repr(o) for o in UPSERT_OPS)}) THEN 'upsert' "
               f"WHEN b.op IN ({', '.join(repr(o) for o in DELETE_OPS)}) THEN 'delete' "
               "WHEN b.op IS NOT NULL AND b.op <> '' THEN '!bad_op' "
               "WHEN b.after_kind IS NULL THEN '!no_op' "
               "WHEN b.after_kind = 'VOID' THEN 'delete' "
               "WHEN b.after_kind = 'OBJECT' THEN 'upsert' ELSE '!bad_after' END")
    key_err = ("CASE WHEN b.key IS NULL THEN 'no_key' "
               "WHEN substring(schema_of_variant(b.key), 1, 6) NOT IN ('OBJECT', 'ARRAY<') THEN 'bad_key' END")
    after_err = ("CASE WHEN b.after_kind IS NULL THEN 'no_after' "
                 "WHEN b.after_kind <> 'OBJECT' THEN 'bad_after' END")
    hlc = "CASE WHEN b.hlc RLIKE '^[0-9]+[.][0-9]+$' THEN try_cast(b.hlc AS decimal(38,10)) END"
    # The image before the change only tells the kind of events without an op, so it is read for those alone.
    before = "try_variant_get(b.ev, '$.before', 'variant')"
    before_kind = k(before)
    ev_kind = ("CASE WHEN b.op IS NOT NULL AND b.op <> '' THEN b.op "
               "WHEN NOT b.isobj THEN 'unknown' "
               "WHEN b.after_kind = 'VOID' THEN 'delete' "
               f"WHEN b.after_kind = 'OBJECT' AND {before_kind} = 'OBJECT' THEN 'update' "
               f"WHEN b.after_kind = 'OBJECT' AND ({before} IS NULL OR {before_kind} = 'VOID') "
               "THEN 'create_or_update' ELSE 'unknown' END")
    return ("transform(evs, b -> named_struct("
            "'pos', b.pos, 'isobj', b.isobj, 'key', b.key, 'after', b.after, "
            f"'src_err', {src_err}, 'database_name', {db}, 'schema_name', {sch}, 'table_name', {tbl}, "
            f"'op0', {op_kind}, 'key_err', {key_err}, 'after_err', {after_err}, "
            f"'hlc', {hlc}, 'ev_kind', {ev_kind}))")


def _stage_errors() -> str:
    unquote_s = S.unquote("c.schema_name")
    unquote_t = S.unquote("c.table_name")
    err = ("CASE WHEN NOT c.isobj THEN 'not_object' "
           "WHEN c.src_err IS NOT NULL THEN c.src_err "
           "WHEN startswith(c.op0, '!') THEN substring(c.op0, 2) "
           "WHEN c.key_err IS NOT NULL THEN c.key_err "
           "WHEN c.op0 = 'upsert' AND c.after_err IS NOT NULL THEN c.after_err END")
    ok = "c.isobj AND c.src_err IS NULL"
    return ("transform(evs, c -> named_struct("
            "'pos', c.pos, 'key', c.key, 'after', c.after, 'ev_kind', c.ev_kind, "
            "'hlc', c.hlc, "
            f"'src_err', CASE WHEN c.isobj THEN c.src_err END, "
            f"'database_name', CASE WHEN {ok} THEN c.database_name END, "
            f"'schema_name', CASE WHEN {ok} THEN {unquote_s} END, "
            f"'table_name', CASE WHEN {ok} THEN {unquote_t} END, "
            f"'isobj', c.isobj, 'error', {err}, "
            f"'op', CASE WHEN ({err}) IS NULL THEN c.op0 END))")


def decode_payload(parsed: DataFrame, specs: DataFrame | None = None) -> DataFrame:
    """Add the ``evs`` array of decoded events and, when ``specs`` (see
    :func:`mapping_specs`) is given, routing, key normalisation, typing and
    the admission outcome of each request."""
    df = (parsed.withColumn("evs", _e(_stage_fields()))
          .withColumn("evs", _e(_stage_texts()))
          .withColumn("evs", _e(_stage_names()))
          .withColumn("evs", _e(_stage_decide()))
          .withColumn("evs", _e(_stage_errors())))
    if specs is None:
        return df
    df = df.join(bounded_broadcast(specs), "mapping_id", "left")
    return _route_and_type(df)


def _route_and_type(df: DataFrame) -> DataFrame:
    first = "try_element_at(evs, 1)"
    route_code = (
        "transform(evs, e -> CASE WHEN e.database_name <> spec_source_database THEN 'wrong_database' "
        "WHEN NOT exists(spec_tables, t -> t.source_schema = e.schema_name AND t.source_table = e.table_name) "
        "THEN 'unmapped_table' "
        f"WHEN e.schema_name <> {first}.schema_name OR e.table_name <> {first}.table_name "
        "THEN 'mixed_tables' END)")
    df = (df.withColumn("_dec_err", _e("try_element_at(filter(evs, e -> e.error IS NOT NULL), 1).error"))
          .withColumn("_route_codes", _e(f"CASE WHEN kind = 'row_batch' THEN {route_code} END"))
          .withColumn("route_error", _e(
              "CASE WHEN kind <> 'row_batch' THEN NULL "
              "WHEN spec_tables IS NULL THEN 'unknown_mapping' "
              "WHEN _dec_err IS NOT NULL THEN 'bad_event' "
              "ELSE try_element_at(filter(_route_codes, x -> x IS NOT NULL), 1) END"))
          .withColumn("dst", _e(
              "CASE WHEN kind = 'row_batch' AND route_error IS NULL THEN try_element_at(filter(spec_tables, "
              f"t -> t.source_schema = {first}.schema_name AND t.source_table = {first}.table_name), 1) END"))
          .drop("_route_codes"))
    # Key normalisation: array keys by position, object keys by name.
    nk = ("transform(evs, e -> named_struct('e', e, "
          "'karr', try_variant_get(e.key, '$', 'array<variant>'), "
          "'kmap', try_variant_get(e.key, '$', 'map<string,variant>')))")
    nk2 = ("transform(evs, x -> named_struct('e', x.e, "
           "'nk_err', CASE WHEN x.karr IS NOT NULL AND size(x.karr) <> size(dst.keycols) THEN 'key_length' END, "
           "'nkey', CASE WHEN x.karr IS NOT NULL THEN CASE WHEN size(x.karr) = size(dst.keycols) "
           "THEN map_from_arrays(dst.keycols, x.karr) END "
           "ELSE map_filter(x.kmap, (k, v) -> array_contains(dst.keycols, k)) END))")
    key_json = ("CASE WHEN y.nk_err IS NULL THEN concat('{', array_join(transform("
                "filter(dst.keycols, k -> try_element_at(y.nkey, k) IS NOT NULL), "
                f"k -> concat({S.json_str('k')}, ':', to_json(try_element_at(y.nkey, k)))), ','), '}}') END")
    img = ("CASE WHEN y.e.op = 'upsert' THEN try_variant_get(y.e.after, '$', 'map<string,variant>') "
           "ELSE y.nkey END")
    nk3 = (f"transform(evs, y -> named_struct('e', y.e, 'nk_err', y.nk_err, 'key_json', {key_json}, "
           f"'img', {img}))")
    typed_one = S.typed_value("try_element_at(z.img, c.name)", "c")
    typing = ("transform(evs, z -> named_struct('e', z.e, 'nk_err', z.nk_err, 'key_json', z.key_json, "
              "'typed', transform(dst.cols, c -> named_struct('name', c.name, 'fam', c.fam, "
              "'pk', c.pk_position, 'nn', c.not_null, "
              "'t', CASE WHEN z.e.op = 'delete' AND c.pk_position IS NULL "
              f"THEN named_struct('sv', cast(NULL AS string), 'ok', true) ELSE {typed_one} END))))")
    type_err = ("try_element_at(transform(filter(w.typed, t -> NOT t.t.ok OR "
                "(w.e.op = 'upsert' AND t.nn AND t.t.sv IS NULL)), "
                "t -> CASE WHEN NOT t.t.ok THEN 'bad_value' ELSE 'not_null' END), 1)")
    frag = S.json_fragment("t.t.sv", "t.fam")
    ckey = ("concat('{', array_join(transform(dst.keycols, k -> concat(" + S.json_str("k") + ", ':', "
            "coalesce(try_element_at(transform(filter(w.typed, t -> t.name = k), t -> " + frag + "), 1), "
            "'null'))), ','), '}')")
    finish = ("transform(evs, w -> named_struct('pos', w.e.pos, 'op', w.e.op, 'hlc', w.e.hlc, "
              "'nk_err', w.nk_err, 'key_json', w.key_json, 'type_err', " + type_err + ", "
              "'ckey', " + ckey + ", "
              "'typed', transform(w.typed, t -> named_struct('name', t.name, 'fam', t.fam, 'sv', t.t.sv))))")
    typed = (df.withColumn("tevs", _e(f"CASE WHEN dst IS NOT NULL THEN {nk} END"))
             .withColumn("tevs", _e(nk2.replace("transform(evs,", "transform(tevs,")))
             .withColumn("tevs", _e(nk3.replace("transform(evs,", "transform(tevs,")))
             .withColumn("tevs", _e(typing.replace("transform(evs,", "transform(tevs,")))
             .withColumn("tevs", _e(finish.replace("transform(evs,", "transform(tevs,"))))
    outcome = (typed
               .withColumn("_nk_err", _e("try_element_at(filter(tevs, e -> e.nk_err IS NOT NULL), 1).nk_err"))
               .withColumn("_type_err", _e("try_element_at(filter(tevs, e -> e.type_err IS NOT NULL), 1).type_err"))
               .withColumn("outcome", _e(
                   "CASE WHEN spec_tables IS NULL THEN 'unknown_mapping' "
                   "WHEN reason IS NOT NULL OR _dec_err IS NOT NULL OR route_error IS NOT NULL "
                   "OR _nk_err IS NOT NULL THEN 'bad_request' "
                   "WHEN _type_err IS NOT NULL THEN 'internal_error' "
                   "WHEN kind = 'resolved' THEN 'watermark' ELSE 'accepted' END"))
               .withColumn("first_error", _e(
                   "CASE outcome WHEN 'unknown_mapping' THEN 'unknown_mapping' "
                   "WHEN 'bad_request' THEN coalesce(reason, _dec_err, route_error, _nk_err) "
                   "WHEN 'internal_error' THEN _type_err END")))
    return outcome


# ---------------------------------------------------------------- public views

def decode(requests: DataFrame, mapping_tables: DataFrame | None = None,
           catalog_columns: DataFrame | None = None) -> DataFrame:
    """Parse and decode distinct requests; with the configuration, also route,
    normalise keys, type row images and decide each request's outcome."""
    parsed = parse_requests(requests)
    if mapping_tables is None:
        return decode_payload(parsed)
    return decode_payload(parsed, mapping_specs(mapping_tables, catalog_columns))


def without_raw_events(decoded: DataFrame) -> DataFrame:
    """Decoded requests without what only their decoding needs, to be kept: column specs, and the raw events
    of all but rejected requests.  The typed events stay."""
    return (decoded.drop("evs")
            .withColumn("payload", F.when(~F.col("outcome").isin("accepted", "watermark"), F.col("payload")))
            .withColumn("spec_tables", F.transform("spec_tables", lambda t: t["dest_table"]))
            .withColumn("dst", F.col("dst").dropFields("cols")))


def classify_requests(decoded: DataFrame) -> DataFrame:
    """Kind (``resolved``, ``row_batch``, ``rejected``) and first failing body check."""
    return decoded.select("request_seq", "mapping_id", "kind", "reason", "resolved",
                          F.col("n_events").cast("int").alias("n_events"))


def _events(decoded: DataFrame) -> DataFrame:
    # ``evs`` is NULL unless the request is a row batch, so no filter is needed.
    return decoded.select("request_seq", "mapping_id", F.inline("evs"))


def decode_events(decoded: DataFrame) -> DataFrame:
    """One row per payload element: operation or first error, commit time."""
    return _events(decoded).select("request_seq", F.col("pos").cast("int").alias("pos"),
                                   "op", "error", "hlc")


def resolve_source(decoded: DataFrame) -> DataFrame:
    """Source database, schema and table of each object event."""
    return (_events(decoded).filter("isobj")
            .select("request_seq", F.col("pos").cast("int").alias("pos"), "database_name",
                    "schema_name", "table_name", F.col("src_err").alias("error")))


def route_events(decoded: DataFrame) -> DataFrame:
    """Destination of each row batch, or why it cannot be routed."""
    return (decoded.filter(F.col("kind") == "row_batch")
            .select("request_seq", "mapping_id", F.col("dst.dest_database").alias("dest_database"),
                    F.col("dst.dest_schema").alias("dest_schema"),
                    F.col("dst.dest_table").alias("dest_table"), "route_error"))


def _typed_events(decoded: DataFrame) -> DataFrame:
    return (decoded.filter(F.col("dst").isNotNull())
            .select("request_seq", "mapping_id", "received_at", "outcome",
                    F.col("dst.dest_table").alias("dest_table"),
                    F.col("dst.table_order").alias("table_order"), F.inline("tevs")))


def normalize_keys(decoded: DataFrame) -> DataFrame:
    """Key of each routed event as a compact JSON object in key order, its values as written in the body.

    Built-in functions read 1.50 as 1.5, so bodies with such numbers have their keys read in batches in Python."""
    body = F.when(F.col("body").rlike(r"[:\[,]\s*-?[0-9]+[.eE]|[:\[,]\s*-0"), F.col("body"))
    routed = (decoded.filter(F.col("dst").isNotNull())
              .select("request_seq", "tevs", written_keys_column(body, F.to_json("dst.keycols")).alias("written"))
              .select("request_seq", "written", F.inline("tevs")))
    written = F.coalesce(F.try_element_at("written", (F.col("pos") + 1).cast("int")), F.col("key_json"))
    return routed.select("request_seq", F.col("pos").cast("int").alias("pos"),
                         F.when(F.col("key_json").isNotNull(), written).alias("key_json"), F.col("nk_err").alias("error"))


def project_typed_rows(decoded: DataFrame, dest_table: str, columns: dict[str, str]) -> DataFrame:
    """Typed rows of one destination table's events.

    ``columns`` maps output column names to Spark SQL types; columns missing
    from a destination are NULL, and every value column is NULL for an event
    with a typing error."""
    ev = (decoded.filter((F.col("dst.dest_table") == dest_table) & F.col("route_error").isNull()
                         & ~F.exists("tevs", lambda e: e["nk_err"].isNotNull()))
          .select("request_seq", "mapping_id", F.inline("tevs")))
    vals = F.map_from_entries(F.transform("typed", lambda v: F.struct(v["name"], v["sv"])))
    out = [F.col("request_seq"), F.col("pos").cast("int").alias("pos"), F.col("mapping_id"), F.col("op")]
    for name, dtype in columns.items():
        out.append(F.when(F.col("type_err").isNull(), F.try_element_at(vals, F.lit(name)).cast(dtype))
                   .alias(name))
    out += [F.col("hlc"), F.col("type_err").alias("error")]
    return ev.select(*out)


def admit_batches(decoded: DataFrame) -> DataFrame:
    """Outcome and first error of every request."""
    return decoded.select("request_seq", "mapping_id", "outcome", "first_error",
                          F.col("n_events").cast("int").alias("n_events"))


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Rejected requests, whole, with outcome and first error."""
    return (decoded.filter(~F.col("outcome").isin("accepted", "watermark"))
            .select("request_seq", "mapping_id", "received_at", "body", "outcome", "first_error"))


def dead_letter_report(decoded: DataFrame) -> DataFrame:
    """Rejected requests per mapping, outcome and first error."""
    dl = dead_letters(decoded)
    return (dl.groupBy("mapping_id", "outcome", "first_error")
            .agg(F.count_distinct("request_seq").alias("requests"),
                 F.count_distinct("body").alias("distinct_bodies"),
                 F.min("request_seq").alias("first_seq"),
                 F.max("request_seq").alias("last_seq"),
                 F.max_by("received_at", "request_seq").alias("last_received_at")))


def profile_feed(decoded: DataFrame) -> DataFrame:
    """Events per mapping, source topic and kind, with the first occurrence."""
    ev = _events(decoded)
    topic = F.when(F.col("src_err").isNull() & F.col("isobj"),
                   F.concat_ws(".", "database_name", "schema_name", "table_name"))
    return (ev.withColumn("topic", topic)
            .groupBy("mapping_id", "topic", F.col("ev_kind").alias("event_kind"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("request_seq").alias("requests"),
                 F.min(F.struct("request_seq", "pos")).alias("_first"))
            .select("mapping_id", "topic", "event_kind", "events", "requests",
                    F.col("_first.request_seq").alias("first_seq"),
                    F.col("_first.pos").cast("int").alias("first_pos")))


ROW_JSON_SQL = ("concat('{', array_join(transform(typed, t -> concat(" + S.json_str("t.name")
                + ", ':', " + S.json_fragment("t.sv", "t.fam") + ")), ','), '}')")


def changes(decoded: DataFrame, *more: str) -> DataFrame:
    """Admitted row changes: one row per event of an accepted request, with
    its destination, arrival position, commit time, typed key and image, and
    ``more`` columns of the request, such as ``received_at``.
    The image columns are derived after the explode, so jobs that do not
    select them do not compute them."""
    return (_typed_events(decoded).filter(F.col("outcome") == "accepted")
            .select("mapping_id", "dest_table", "table_order", "request_seq", *more,
                    F.col("pos").cast("int").alias("pos"), "op", "hlc",
                    F.col("ckey").alias("key_json"), F.expr(ROW_JSON_SQL).alias("row_json"),
                    F.transform("typed", lambda t: F.struct(t["name"].alias("name"), t["sv"].alias("sv")))
                    .alias("values")))


# ---------------------------------------------------------------- snapshot rows

def _image_outputs(arr: str, keycols: str) -> dict[str, str]:
    """SQL of the typed key, row image and value list of a typed column array."""
    frag = S.json_fragment("t.t.sv", "t.fam")
    return {
        "key_json": ("concat('{', array_join(transform(" + keycols + ", k -> concat(" + S.json_str("k")
                     + ", ':', coalesce(try_element_at(transform(filter(" + arr + ", t -> t.name = k), t -> "
                     + frag + "), 1), 'null'))), ','), '}')"),
        "row_json": ("concat('{', array_join(transform(" + arr + ", t -> concat(" + S.json_str("t.name")
                     + ", ':', " + frag + ")), ','), '}')"),
        "values": "transform(" + arr + ", t -> named_struct('name', t.name, 'sv', t.t.sv))",
        "error": ("try_element_at(transform(filter(" + arr + ", t -> NOT t.t.ok), "
                  "t -> 'bad_value'), 1)"),
    }


def snapshot_changes(snapshot: DataFrame, source_table: str, mapping_tables: DataFrame,
                     catalog_columns: DataFrame, side: str = "source", db_col: str = "db_name",
                     request_seq: int = -(2 ** 63), max_tables: int = MAX_SPEC_ROWS) -> DataFrame:
    """Rows of a table snapshot as upsert changes of each mapping that maps
    ``source_table``, typed for the mapping's destination table.

    ``side='source'`` takes the rows of the mapping's source database;
    ``side='target'`` those of its destination database.  Columns are matched
    by name: destination columns the snapshot lacks are NULL, snapshot columns
    the destination lacks are dropped, and JSON text becomes its canonical
    JSON value for a JSON column (the JSON literal null included).  Changes
    get ``request_seq`` (by default before every delivery) and position 0.

    The snapshot columns are already typed, so the conversion is planned on
    the driver from the catalog (a few rows per mapped column) as ordinary
    column expressions, one branch per distinct destination layout."""
    spark = snapshot.sparkSession
    maps = (mapping_tables.filter(F.col("source_table") == source_table).dropDuplicates()
            .limit(max_tables + 1).collect())
    if len(maps) > max_tables:
        raise ValueError("mapping configuration too large to plan on the driver")
    dests = {(m.dest_database, m.dest_schema, m.dest_table) for m in maps}
    cols = (catalog_columns.filter(F.col("side") == "target")
            .select("database_name", "schema_name", "table_name", "ordinal", "column_name", "sql_type",
                    "type_kind", "pk_position").collect())
    spec: dict[tuple, list] = {}
    for r in cols:
        if (r.database_name, r.schema_name, r.table_name) in dests:
            spec.setdefault((r.database_name, r.schema_name, r.table_name), []).append(r)
    present = {c: snapshot.schema[c].dataType.typeName() for c in snapshot.columns}
    rows = []
    # Mappings whose destination tables have the same columns share one branch.
    groups: dict[tuple, list[str]] = {}
    for m in maps:
        db = m.source_database if side == "source" else m.dest_database
        rows.append((m.mapping_id, db, m.dest_table, m.table_order))
        dcols = sorted(spec.get((m.dest_database, m.dest_schema, m.dest_table), []), key=lambda r: r.ordinal)
        sig = tuple((r.column_name, S.family(r.sql_type, r.type_kind), r.sql_type.lower(), r.pk_position)
                    for r in dcols)
        groups.setdefault(sig, []).append(m.mapping_id)
    if not rows:
        return spark.createDataFrame([], "mapping_id string, dest_table string, table_order int, request_seq long, "
                                         "pos int, op string, hlc decimal(38,10), key_json string, "
                                         "row_json string, values array<struct<name:string,sv:string>>")
    names: list[str] = []
    per_column: dict[str, dict[tuple, list[str]]] = {}
    branches = {"key_json": None, "row_json": None, "values": None}
    for sig, ids in groups.items():
        fams = {name: fam for name, fam, _, _ in sig}
        frag = lambda name: F.expr(S.json_fragment(f"`__sv_{name}`", f"'{fams[name]}'"))
        key_cols = [name for name, _, _, pk in sorted((c for c in sig if c[3] is not None), key=lambda c: c[3])]
        for name, fam, sql_type, _ in sig:
            if name not in names:
                names.append(name)
            per_column.setdefault(name, {}).setdefault((fam, sql_type), []).extend(ids)
        kj = F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(_json_name(k) + ":"), frag(k))
                                                      for k in key_cols]), F.lit("}"))
        rj = F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(_json_name(n) + ":"), frag(n))
                                                      for n, _, _, _ in sig]), F.lit("}"))
        vals = F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"__sv_{n}").alias("sv")) for n, _, _, _ in sig])
        cond = F.col("mapping_id").isin(*ids)
        for name, expr in (("key_json", kj), ("row_json", rj), ("values", vals)):
            b = branches[name]
            branches[name] = F.when(cond, expr) if b is None else b.when(cond, expr)
    targets = spark.createDataFrame(rows, "mapping_id string, _db string, dest_table string, table_order int")
    j = snapshot.join(F.broadcast(targets), F.col(db_col) == F.col("_db"))
    svs = []
    for name in names:
        parts = None
        for (fam, sql_type), ids in per_column[name].items():
            v = _snapshot_value(name, present.get(name), fam, sql_type)
            cond = F.col("mapping_id").isin(*ids)
            parts = F.when(cond, v) if parts is None else parts.when(cond, v)
        svs.append(parts.alias(f"__sv_{name}"))
    return (j.select("mapping_id", "dest_table", "table_order", *svs)
            .select("mapping_id", "dest_table", "table_order",
                    F.lit(request_seq).cast("bigint").alias("request_seq"), F.lit(0).alias("pos"),
                    F.lit("upsert").alias("op"), F.lit(None).cast("decimal(38,10)").alias("hlc"),
                    branches["key_json"].alias("key_json"), branches["row_json"].alias("row_json"),
                    branches["values"].alias("values")))


def _json_name(name: str) -> str:
    return '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '"'


def _snapshot_value(name: str, dtype: str | None, fam: str, sql_type: str):
    """Typed text of a snapshot column for a destination column family."""
    if dtype is None:
        return F.lit(None).cast("string")
    c = F.col(name)
    if fam == "int":
        lo, hi = S.INT_RANGES.get(sql_type.lower(), S.INT_RANGES["int8"])
        n = c.cast("decimal(38,0)") if dtype != "string" else F.expr(f"try_cast(trim(`{name}`) AS decimal(38,0))")
        return F.when(n.between(lo, hi), n.cast("bigint").cast("string"))
    if fam == "float":
        return c.cast("double").cast("string")
    if fam == "bool":
        return c.cast("boolean").cast("string")
    if fam == "timestamp":
        ts = c if dtype == "timestamp" else F.expr(f"try_cast(`{name}` AS timestamp)")
        return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")),
                             "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if fam == "date":
        return c.cast("date").cast("string")
    if fam == "json":
        return F.expr(S.canonical_json_text(f"`{name}`"))
    if dtype == "timestamp":
        return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")),
                             "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")
