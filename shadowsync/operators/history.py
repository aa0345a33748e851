"""Row versions with the commit times between which they were valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .apply import KEY
from .running import running


def timed_changes(changes: DataFrame) -> DataFrame:
    """The change that counts at each commit time of a key: of several, the last to arrive.

    So redeliveries and stale replays add nothing."""
    last = F.max(F.struct("request_seq", "pos", "op", "row_json")).alias("last")
    return (changes.filter(F.col("hlc").isNotNull()).groupBy(*KEY, "hlc").agg(last)
            .select(*KEY, "hlc", "last.op", "last.row_json"))


def row_versions(timed: DataFrame, rows_at_once: int = 1_000_000) -> DataFrame:
    """One row for each upsert of ``timed`` (see :func:`timed_changes`; store it first).

    A version is valid from its commit time until the key's next change, upsert or delete."""
    ends = running(timed, KEY, "hlc", "hlc", "min", "valid_to", reverse=True, rows_at_once=rows_at_once)
    return (ends.filter(F.col("op") == "upsert")
            .select(*KEY, F.col("hlc").alias("valid_from"), "valid_to", "row_json"))


def versions_at(history: DataFrame, hlc) -> DataFrame:
    """The rows as they stood at a commit time."""
    at = F.lit(hlc).cast("decimal(38,10)")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
