"""Differences between what the feed sends and what the destination holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sql as S
from . import feed as FD
from .apply import KEY


def detect_schema_drift(decoded: DataFrame, specs: DataFrame) -> DataFrame:
    """Every field of the upserted row images and every destination column, with how often it is filled.

    It shows fields that are silently dropped (``in_destination`` is false), columns that stay
    empty, and fields of several JSON types.  Readable upserts of rejected requests count too.
    Generated columns are left out."""
    tables = specs.select("mapping_id", "spec_source_database", F.inline("spec_tables"))
    events = decoded.filter(F.col("spec_tables").isNotNull()).select("request_seq", "mapping_id", F.inline("evs"))
    routed = (events.filter(F.col("error").isNull() & (F.col("op") == "upsert"))
              .join(FD.bounded_broadcast(tables.select("mapping_id", "dest_table", F.col("spec_source_database").alias("database_name"),
                                                       F.col("source_schema").alias("schema_name"), F.col("source_table").alias("table_name"))),
                    ["mapping_id", "database_name", "schema_name", "table_name"]))
    totals = routed.groupBy("mapping_id", "dest_table").agg(F.count(F.lit(1)).alias("events"))
    fields = routed.select("request_seq", "mapping_id", "dest_table", F.explode(F.expr("variant_get(after, '$', 'map<string,variant>')")).alias("field_name", "value"))
    kind = F.expr(S.vkind_base("value"))
    json_type = (F.when(kind == "VOID", None).when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind)).otherwise("number"))
    sent = (fields.withColumn("json_type", json_type).groupBy("mapping_id", "dest_table", "field_name")
            .agg(F.count("json_type").alias("filled"), F.count_if(F.col("json_type").isNull()).alias("null_values"),
                 F.array_sort(F.collect_set("json_type")).alias("json_types"),
                 F.min("request_seq").alias("first_seq"), F.max("request_seq").alias("last_seq")))
    columns = tables.select("mapping_id", "dest_table", F.inline("cols")).select(
        "mapping_id", "dest_table", F.col("name").alias("field_name"), F.col("generated").isNotNull().alias("generated"))
    key = ["mapping_id", "dest_table", "field_name"]
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (sent.join(columns.distinct(), key, "full_outer").join(totals, ["mapping_id", "dest_table"])
            .filter(~F.coalesce("generated", F.lit(False)))
            .select(*key, F.col("generated").isNotNull().alias("in_destination"), count("filled").alias("filled"),
                    count("null_values").alias("null_values"), (F.col("events") - count("filled") - count("null_values")).alias("absent"),
                    F.coalesce("json_types", F.array().cast("array<string>")).alias("json_types"), "first_seq", "last_seq"))


def trace_unmatched_rows(source: DataFrame, target: DataFrame, changes: DataFrame, lost: DataFrame) -> DataFrame:
    """Keys that only one side holds, with what the feed knows about them.

    ``source`` and ``target`` hold the keys of both sides, ``changes`` the admitted changes and
    ``lost`` the rows of :func:`rejected.rows_lost_to_dead_letters`.  ``feed_state`` is
    ``rejected``, ``in_shadow``, ``deleted`` or ``never_delivered``."""
    held = (source.select(*KEY, F.lit(1).alias("side")).unionByName(target.select(*KEY, F.lit(2).alias("side")))
            .groupBy(*KEY).agg(F.min("side").alias("low"), F.max("side").alias("high")).filter("low = high"))
    latest = (changes.select(*KEY, F.struct("request_seq", "pos", "op").alias("change"))
              .groupBy(*KEY).agg(F.max("change").alias("latest")))
    rejected = lost.select(*KEY, F.col("last_seq").alias("lost_seq"))
    state = (F.when(F.col("lost_seq").isNotNull(), "rejected").when(F.col("latest.op") == "upsert", "in_shadow")
             .when(F.col("latest.op") == "delete", "deleted").otherwise("never_delivered"))
    return (held.join(latest, KEY, "left").join(rejected, KEY, "left")
            .select(*KEY, F.when(F.col("low") == 1, "missing").otherwise("extraneous").alias("status"), state.alias("feed_state"),
                    F.coalesce("lost_seq", "latest.request_seq").alias("last_seq")))
