"""Near duplicates by min-max hashing of word shingles.

A document's set of shingles is permuted by many hash functions. Both the smallest and the
largest value of each are kept, so one evaluation gives two samples of the similarity. Bands of
several values put similar sets into common buckets; links are confirmed on the full sets.

Documents with equal sets are represented by one of them. Within a bucket, sets are first
compared with a hub each round, and linked ones count as one from then on. The first hub is the
set that meets most others, often the original of the copies. Only sets that are still apart after
that are compared with the rest of their bucket. So large groups of copies cost a few comparisons
per document, not one for each pair. That last comparison is pruned exactly, see remaining_pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shadowsync.llm.components import connected_components
from shadowsync.llm.words import WordBlock, mix, sequence_hashes, text_column, word_blocks
from shadowsync.session import broadcast_if_small, map_batches, write_through

#: Values in a band, and bands. At a similarity of 0.8 two sets share a bucket but for 2 in a million pairs.
BAND_VALUES, BANDS = 6, 44

#: Rounds in which the sets of a bucket are compared with one of them.
HUB_ROUNDS = 2

_MULTIPLIERS = mix(np.arange(1, BAND_VALUES * BANDS // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: WordBlock, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes. A shorter text is one shingle; one without words has none."""
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    at = np.arange(len(block.hashes))
    first = at == np.repeat(block.bounds[:-1], np.diff(block.bounds))
    starts = np.flatnonzero((at + words <= ends) | first)
    hashes = sequence_hashes(block.hashes, starts, np.minimum(starts + words, ends[starts]))
    bounds = np.searchsorted(starts, block.bounds)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield np.unique(hashes[a:b])


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band: half of the bands hold smallest values, half largest."""
    low, high = np.full(len(_MULTIPLIERS), 2**64 - 1, dtype=np.uint64), np.zeros(len(_MULTIPLIERS), dtype=np.uint64)
    for some in np.split(shingles, range(1024, len(shingles), 1024)):
        values = _MULTIPLIERS[:, None] * some
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    starts = np.arange(BANDS) * BAND_VALUES
    return mix(sequence_hashes(np.concatenate([low, high]), starts, starts + BAND_VALUES) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sign(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the set) and buckets of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(text_column(batch.column("text")), fold_case=True):
                sets = list(shingle_sets(block, words))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([bucket_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "buckets"],
                )

    return map_batches(docs, work, "doc_id long, n_shingles long, set_key binary, buckets array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """node (the doc_id) and shingles, its whole set as sorted 64-bit numbers."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(text_column(batch.column("text")), fold_case=True):
                sets = pa.array([s.tobytes() for s in shingle_sets(block, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(block)), sets], names=["node", "shingles"])

    return map_batches(docs, work, "node long, shingles binary")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose sets have 100 * intersection >= percent * union.

    Sets are wide and pairs narrow, so where the pairs are few, they go to the sets: then only
    sets that are in a pair are shuffled.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64)
                together = np.sort(np.concatenate([x, y]))
                common = int((together[1:] == together[:-1]).sum())
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    own = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set"))
    size = lambda x: F.octet_length(f"{x}_set")
    close = 100 * F.least(size("a"), size("b")) >= percent * F.greatest(size("a"), size("b"))
    pairs = broadcast_if_small(pairs)
    compared = own("a").join(pairs, "a").join(own("b").join(pairs.select("b"), "b", "left_semi"), "b")
    return map_batches(compared.filter(close), work, "a long, b long")


def remaining_pairs(now: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a bucket that are still apart and may be linked all the same.

    now: bucket, node, component and main, the bucket's largest component. The shingles that are
    usual in a main component form its core. Two sets that share no shingle outside the core have
    no more in common than the smaller of their parts inside it. So a linked pair either has
    enough inside, or shares unusual shingles. How many a set must share follows from its size;
    with all but so many of its shingles, the rarest first, it meets every partner. Pairs that
    meet are counted out on their unusual shingles. All other pairs are left out unseen.
    """

    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cores = [np.unique(np.frombuffer(b"".join(x), dtype=np.uint64)).tobytes() for x in batch.column("some").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("main"), pa.array(cores, pa.binary())], names=["main", "core"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, unusual = [], []
            for own, core in zip(batch.column("shingles"), batch.column("core"), strict=True):
                own, core = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (own, core))
                sizes.append(len(own))
                unusual.append(np.setdiff1d(own, core, assume_unique=True).view(np.int64))
            inside = [n - len(x) for n, x in zip(sizes, unusual, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("main", "node", "component")), pa.array(sizes, pa.int64()), pa.array(inside, pa.int64()), pa.array(unusual, pa.list_(pa.int64()))],
                names=["main", "node", "component", "size", "inside", "unusual"],
            )

    nodes = write_through(now.select("main", "node", "component").distinct(), "apart-nodes")
    picked = nodes.filter("component = main").groupBy("main").agg(F.array(*(F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(8))).alias("nodes"))
    picked = write_through(picked.select("main", F.explode(F.array_distinct("nodes")).alias("node")), "core-nodes")
    some = sets.join(broadcast_if_small(picked), "node").groupBy("main").agg(F.collect_list("shingles").alias("some"))
    cores = map_batches(some, union, "main long, core binary")
    parts = sets.join(broadcast_if_small(nodes), "node").join(cores, "main").select("main", "node", "component", "shingles", "core")
    parts = write_through(map_batches(parts, split, "main long, node long, component long, size long, inside long, unusual array<long>"), "inside-and-unusual")
    renamed = lambda df, *same: df.select(*same, *(F.col(c).alias(f"other_{c}") for c in df.columns if c not in same))

    needed = F.greatest(F.ceil(F.col("size") * percent / 100 - F.col("inside")), F.lit(1))
    by_shingle = parts.select("main", "node", "component", (F.size("unusual") - needed + 1).alias("rarest"), F.explode("unusual").alias("shingle"))
    usage = by_shingle.groupBy("main", "shingle").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    rare_first = Window.partitionBy("main", "node").orderBy(F.coalesce("uses", F.lit(1)), "shingle")
    rarest = by_shingle.join(usage, ["main", "shingle"], "left").withColumn("rank", F.row_number().over(rare_first)).filter("rank <= rarest AND uses > 1")
    rarest = write_through(rarest.select("main", "shingle", "node", "component"), "rarest-shingles")
    sharing = rarest.filter("component <> main").join(renamed(rarest, "main", "shingle"), ["main", "shingle"]).filter("component <> other_component")
    sharing = write_through(sharing.select("main", *ordered("node", "other_node")).distinct(), "sharing-pairs")
    part = lambda x: parts.select("main", F.col("node").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("size", "inside", "unusual")))
    common = F.size(F.array_intersect("a_unusual", "b_unusual")) + F.least("a_inside", "b_inside")
    sharing = sharing.join(part("a"), ["main", "a"]).join(part("b"), ["main", "b"]).filter((100 + percent) * common >= percent * (F.col("a_size") + F.col("b_size")))
    members = now.select("bucket", "main", "node").join(parts.drop("unusual"), ["main", "node"]).drop("main")
    enough = (100 + percent) * F.least("inside", "other_inside") >= percent * (F.col("size") + F.col("other_size"))
    apart = members.join(now.filter("component <> main"), ["bucket", "node"], "left_semi")
    inside = apart.join(renamed(members, "bucket"), "bucket").filter((F.col("component") != F.col("other_component")) & enough)
    return sharing.select("a", "b").unionAll(inside.select(*ordered("node", "other_node")))


def ordered(one: str, other: str) -> list[F.Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def link_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the nodes that share a bucket, by links of at least `percent`: (node, component)."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    central = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("company"))
    members = write_through(members.join(central, "node"), "members-and-company")
    components = members.select("node", F.col("node").alias("component")).distinct()
    links = tested = None
    for turn in range(HUB_ROUNDS + 1):
        now = members.join(components, "node")
        central = F.max(F.struct("company", "node")) if turn == 0 else F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node"))
        shares = now.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), central.alias("central"))
        main = shares.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "central", "component")).alias("main"))
        main = main.select("bucket", "parts", "main.component", "main.central.node").toDF("bucket", "parts", "main", "hub")
        now = write_through(now.join(main.filter("parts > 1").drop("parts"), "bucket"), "bucket-members")
        apart = now.filter("component <> main")
        if turn < HUB_ROUNDS:
            pairs = apart.select(*ordered("node", "hub"))
        else:
            pairs = remaining_pairs(now, sets, percent)
        pairs = pairs.distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = write_through(pairs, "pairs")
        if pairs.isEmpty():
            if now.isEmpty():
                break
            continue
        tested = pairs if tested is None else tested.unionAll(pairs)
        found = write_through(confirm(pairs, sets, percent), "confirmed")
        links = found if links is None else links.unionAll(found)
        joined = connected_components(links)
        components = members.select("node").distinct().join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        components = write_through(components, "components")
    return components


def find_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every document, the group of near duplicates that it belongs to.

    docs: doc_id and text; other columns are ignored. Words are compared with A-Z in lower case.
    Two documents are linked if their sets of `words`-word shingles overlap by `percent` of
    their union or more; a group is all that links connect. A text with fewer words is one
    shingle; one without words, or null, is linked with nothing. Rows that share a doc_id count
    as one document, and a row without doc_id stays by itself.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (is it this document's own?).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = write_through(sign(docs, words), "signatures")
    filled = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = write_through(filled.groupBy("set_key").agg(F.min("doc_id").alias("node")), "set-nodes")
    entries = filled.join(nodes, (filled.set_key == nodes.set_key) & (filled.doc_id == nodes.node)).select("node", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("bucket")
    members = write_through(entries.join(shared, "bucket").distinct(), "shared-buckets")
    alike = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), *(F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"x{i}") for i in (0, 1)))
    members = write_through(members.join(alike.groupBy("n", "x0", "x1").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket"), "distinct-buckets")
    involved = write_through(members.select(F.col("node").alias("doc_id")).distinct(), "involved")
    sets = write_through(full_sets(docs.join(broadcast_if_small(involved), "doc_id"), words).dropDuplicates(["node"]), "full-sets")
    components = link_sets(members, sets, percent)
    grouped = nodes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("set_key")).alias("set_key"))
    return found.join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80% or more."""
    return find_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=2)
