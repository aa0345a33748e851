"""Connected components of a graph whose links may fill a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsync.session import write_through


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of the links (a, b) with the smallest node that it is connected to, as (node, component).

    Each round every node points to its smallest neighbour or itself, pointers are followed a few
    steps, and the links are redrawn between the nodes pointed at. Nothing gathers a node's links
    in one place: only their minimum is taken, which Spark combines before the shuffle.
    """
    links = links.select("a", "b").filter("a <> b")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        links = write_through(links.distinct(), "links")
        if links.isEmpty():
            return labels
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "at")
        for _ in range(2):
            further = pointers.select(F.col("at").alias("to"), F.col("to").alias("next"))
            pointers = pointers.join(further, "to", "left").select("at", F.coalesce("next", "to").alias("to"))
        pointers = write_through(pointers, "pointers")
        labels = labels.join(pointers, F.col("component") == F.col("at"), "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = write_through(labels, "labels")
        from_a, from_b = (pointers.select(F.col("at").alias(x), F.col("to").alias(f"{x}_to")) for x in "ab")
        links = links.join(from_a, "a").join(from_b, "b").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).filter("a <> b")
