"""Good events in rejected deliveries.

One bad event rejects its whole batch, with all changes in it.  Here every event of a rejected
batch is decoded again as if it had come alone, by the same rules, so that a fault in one event
does not count against its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import feed as FD
from .apply import KEY


def rejected_events(decoded: DataFrame, specs: DataFrame) -> DataFrame:
    """One decoded request for each event of the rejected row batches of known mappings.

    ``decoded`` is the feed decoded with ``specs`` (see :func:`feed.mapping_specs`).  Each event
    keeps its request's ``request_seq`` and its own position."""
    rejected = decoded.filter((F.col("kind") == "row_batch") & F.col("spec_tables").isNotNull()
                              & (F.col("outcome") != "accepted"))
    alone = (rejected.select("request_seq", "mapping_id", "received_at", "kind", "reason", "resolved",
                             F.posexplode("payload").alias("event_pos", "event"))
             .withColumn("payload", F.array("event")).withColumn("n_events", F.lit(1)).drop("event"))
    out = FD.decode_payload(alone, specs)
    return out.withColumn("tevs", F.transform("tevs", lambda e: e.withField("pos", F.col("event_pos"))))


def readable_changes(events: DataFrame) -> DataFrame:
    """Events with a readable operation, destination and complete key, whatever else is wrong with them.

    The key of an upsert comes from its row image, that of a delete from the event's key."""
    known = events.filter(F.col("dst").isNotNull() & (F.size("dst.keycols") > 0))
    change = F.col("tevs")[0]
    filled = F.transform(F.filter(change["typed"], lambda v: v["sv"].isNotNull()), lambda v: v["name"])
    complete = F.forall("dst.keycols", lambda k: F.array_contains(filled, k))
    return known.filter(complete).select(
        "mapping_id", F.col("dst.dest_table").alias("dest_table"), change["ckey"].alias("key_json"),
        "request_seq", F.col("event_pos").alias("pos"), change["op"].alias("op"))


def rows_lost_to_dead_letters(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Keys whose latest change is in a rejected delivery, so that the shadow is out of date there.

    ``changes`` are the admitted changes, ``events`` the :func:`rejected_events`.  A readable event
    is lost if no admitted change of its key follows it in arrival order."""
    lost = readable_changes(events)
    lost_keys = lost.select(*KEY).distinct()
    latest = (changes.select(*KEY, F.struct("request_seq", "pos", "op").alias("change"))
              .groupBy(*KEY).agg(F.max("change").alias("latest")))
    latest = lost_keys.join(latest, KEY, "left")
    after = F.col("latest").isNull() | (F.struct("request_seq", "pos") > F.struct("latest.request_seq", "latest.pos"))
    return (lost.join(latest, KEY).filter(after).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("lost_events"), F.max(F.struct("request_seq", "pos", "op")).alias("last"),
                 F.coalesce(F.max("latest.op") == "upsert", F.lit(False)).alias("in_shadow"))
            .select(*KEY, "lost_events", F.col("last.op").alias("last_op"), F.col("last.request_seq").alias("last_seq"),
                    F.col("last.pos").alias("last_pos"), "in_shadow"))


def replay_rejected(changes: DataFrame, events: DataFrame) -> DataFrame:
    """The last change of every key with and without the good events of rejected deliveries.

    An event is good if it would have been accepted alone.  It counts at its own place in the
    arrival order, so it never overrides a later change.  Returns the key, ``now`` (the last change
    of all, with ``replayed``) and ``before`` (the last admitted one, NULL if there is none)."""
    keyed = events.filter((F.col("outcome") == "accepted") & (F.size("dst.keycols") > 0))
    cols = [*KEY, F.struct("request_seq", "pos", "op", "row_json", "values").alias("change")]
    both = (changes.select(*cols, F.lit(False).alias("replayed"))
            .unionByName(FD.changes(keyed).select(*cols, F.lit(True).alias("replayed"))))
    return both.groupBy(*KEY).agg(
        F.max(F.struct("change", "replayed")).alias("now"),
        F.max(F.when(~F.col("replayed"), F.col("change"))).alias("before"))


def replayed_differences(replayed: DataFrame) -> DataFrame:
    """Shadow rows that the replay inserts, updates or deletes."""
    had = F.coalesce(F.col("before.op") == "upsert", F.lit(False))
    has = F.col("now.change.op") == "upsert"
    change = (F.when(~had & has, "inserted").when(had & ~has, "deleted")
              .when(had & has & (F.col("before.values") != F.col("now.change.values")), "updated"))
    return (replayed.filter("now.replayed").withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*KEY, "change", F.col("now.change.request_seq").alias("request_seq"), F.col("now.change.pos").alias("pos"),
                    F.when(has, F.col("now.change.row_json")).alias("row_json")))
