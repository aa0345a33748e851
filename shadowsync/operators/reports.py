"""Reports over verifier logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sql as S

SUMMARY_COUNTS = ("rows_verified", "rows_ok", "rows_conditional", "rows_missing", "rows_mismatched",
                  "columns_mismatched", "rows_extraneous")


def strict_json_object(text_col: str) -> F.Column:
    """VARIANT of a text holding exactly one JSON object, NULL otherwise."""
    w = (f"try_parse_json(concat('[', {text_col}, ',\"', sha2({text_col}, 256), '\"]'))")
    ok = (f"coalesce(try_variant_get({w}, '$[1]', 'string') = sha2({text_col}, 256) "
          f"AND try_variant_get({w}, '$[2]', 'variant') IS NULL, false)")
    first = f"variant_get({w}, '$[0]')"
    return F.expr(f"CASE WHEN {ok} AND {S.vkind(first)} = 'OBJECT' THEN {first} END")


def summarize_verify_logs(logs: DataFrame) -> DataFrame:
    """Per run and table: the shards summarised and the sums of each shard's
    last summary line; whether the run completed."""
    parsed = logs.withColumn("v", strict_json_object("line")).filter(F.col("v").isNotNull())
    get = lambda p, t: F.expr(f"try_variant_get(v, '$.{p}', '{t}')")
    ev = parsed.select("run_id", "line_no", get("event", "string").alias("event"),
                       get("database", "string").alias("database_name"),
                       get("schema", "string").alias("schema_name"),
                       get("table", "string").alias("table_name"), get("shard", "bigint").alias("shard"),
                       *[get(c, "bigint").alias(c) for c in SUMMARY_COUNTS])
    done = (ev.filter(F.col("event") == "run_complete").select("run_id").distinct()
            .withColumn("completed", F.lit(True)))
    last = (ev.filter(F.col("event") == "table_summary")
            .groupBy("run_id", "database_name", "schema_name", "table_name", "shard")
            .agg(F.max(F.struct("line_no", *SUMMARY_COUNTS)).alias("l")))
    per_table = (last.groupBy("run_id", "database_name", "schema_name", "table_name")
                 .agg(F.count_distinct("shard").alias("shards"),
                      *[F.sum(f"l.{c}").cast("bigint").alias(c) for c in SUMMARY_COUNTS]))
    return (per_table.join(done, "run_id", "left")
            .withColumn("completed", F.coalesce("completed", F.lit(False))))
