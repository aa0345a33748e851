"""Verification of a target that still catches up with a source at rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .apply import KEY


def states_at(changes: DataFrame, times: dict[str, str]) -> DataFrame:
    """Each key's row as it stood at several arrival times, from one pass over the changes.

    ``changes`` carry ``received_at``; ``times`` maps column names to UTC instants.  A column holds a
    digest of the row after all changes received before its time, or NULL if there was no row."""
    micros = F.unix_micros("received_at")
    change = F.struct("request_seq", "pos", F.when(F.col("op") == "upsert", F.sha2("row_json", 256)).alias("row"))
    before = lambda at: F.unix_micros(F.lit(f"{at}Z").cast("timestamp"))
    return (changes.select(*KEY, micros.alias("at"), change.alias("change")).groupBy(*KEY)
            .agg(*[F.max(F.when(F.col("at") < before(at), F.col("change")))["row"].alias(name) for name, at in times.items()]))


def settle(states: DataFrame, source: str, reads: list[str]) -> DataFrame:
    """The outcome of each key: the source against successive reads of the target.

    Every read but the first looks only at keys that differed in all reads before it.  ``settled`` is
    the first read that agreed (-1: none did) and ``status`` the outcome: ``success``,
    ``missing``, ``extraneous`` or ``mismatching``; NULL for a key that no side holds any more."""
    here = F.col(source)
    agrees = F.array(*[here.eqNullSafe(F.col(read)) for read in reads])
    last = F.col(reads[-1])
    status = (F.when(F.col("settled") >= 0, F.when(here.isNotNull(), "success"))
              .when(last.isNull(), "missing").when(here.isNull(), "extraneous").otherwise("mismatching"))
    return states.withColumn("settled", (F.array_position(agrees, True) - 1).cast("int")).withColumn("status", status)


def summarize_draining(settled: DataFrame, mapping_tables: DataFrame, source: str) -> DataFrame:
    """Counts per mapped table, zeros included; ``live_retry`` counts the keys that differed at the first read."""
    count = lambda condition: F.count_if(condition)
    status: Column = F.col("status")
    found = settled.groupBy("mapping_id", "dest_table").agg(
        count(F.col(source).isNotNull()).alias("verified"), *[count(status == s).alias(s) for s in ("success", "missing", "mismatching", "extraneous")],
        count(F.col("settled") != 0).alias("live_retry"))
    counts = [c for c in found.columns if c not in ("mapping_id", "dest_table")]
    return (mapping_tables.select("mapping_id", "dest_table").distinct().join(found, ["mapping_id", "dest_table"], "left")
            .select("mapping_id", "dest_table", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))
