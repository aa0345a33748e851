"""Removal of long passages that an earlier document already has.

A window is a run of consecutive words of one document. Every word is removed that a window
covers whose words also start somewhere in a document with a smaller doc_id.

Comparing all windows of a corpus would shuffle a hash for every word. So each window is first
reduced to its anchor: the phrase in it with the smallest hash. Equal windows have equal anchors,
and about a dozen neighbouring windows share one. Only windows whose anchor occurs in two documents are
compared themselves. Documents with the same words throughout are settled before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsync.llm.words import WordBlock, sequence_hashes, text_column, word_blocks
from shadowsync.session import map_batches, write_through


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbouring values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def windows(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window of the block, and where each text's windows begin among them."""
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    starts = np.flatnonzero(np.arange(len(ends)) + size <= ends)
    return starts, np.searchsorted(starts, block.bounds)


def window_anchors(block: WordBlock, starts: np.ndarray, size: int) -> np.ndarray:
    phrase = (size + 1) // 2
    first = np.arange(max(len(block.hashes) - phrase + 1, 0))
    return sliding_minimum(sequence_hashes(block.hashes, first, first + phrase), size - phrase + 1)[starts].view(np.int64)


def survey(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_words, words_key (a digest of all its words, joined by a space) and anchors of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch.column("text"))
            for block in word_blocks(texts):
                starts, bounds = windows(block, size)
                anchors = window_anchors(block, starts, size)
                own = [np.unique(anchors[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                keys = [hashlib.sha256(b" ".join(t.as_buffer().to_pybytes().split())).hexdigest() for t in texts.slice(block.first, len(block))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), pa.array(np.diff(block.bounds), pa.int64()), pa.array(keys), pa.array(own, pa.list_(pa.int64()))],
                    names=["doc_id", "n_words", "words_key", "anchors"],
                )

    return map_batches(docs, work, "doc_id long, n_words long, words_key string, anchors array<long>")


def candidate_windows(candidates: DataFrame, size: int) -> DataFrame:
    """(doc_id, window) for the distinct windows whose anchor is in the document's column `anchors`."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(text_column(batch.column("text"))):
                starts, bounds = windows(block, size)
                anchors, hashes = window_anchors(block, starts, size), sequence_hashes(block.hashes, starts, starts + size).view(np.int64)
                found = []
                for i, wanted in enumerate(batch.column("anchors").slice(block.first, len(block))):
                    own = slice(bounds[i], bounds[i + 1])
                    found.append(np.unique(hashes[own][np.isin(anchors[own], wanted.values.to_numpy())]))
                rows = np.repeat(np.arange(block.first, block.first + len(block)), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate(found))], names=["doc_id", "window"])

    return map_batches(candidates, work, "doc_id long, window long")


def cut(candidates: DataFrame, size: int) -> DataFrame:
    """doc_id, words_key, the text without the windows in the column `windows`, and n_removed."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(text_column(batch.column("text"))):
                starts, bounds = windows(block, size)
                hashes = sequence_hashes(block.hashes, starts, starts + size).view(np.int64)
                edges = np.zeros(len(block.hashes) + 1, dtype=np.int64)
                for i, removed in enumerate(batch.column("windows").slice(block.first, len(block))):
                    own = slice(bounds[i], bounds[i + 1])
                    hit = starts[own][np.isin(hashes[own], removed.values.to_numpy())]
                    edges[hit] += 1
                    edges[hit + size] -= 1
                kept = np.cumsum(edges)[:-1] == 0
                raw, texts, left = block.data.tobytes(), [], []
                for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
                    words = np.flatnonzero(kept[a:b]) + a
                    texts.append(b" ".join(raw[x:y] for x, y in zip(block.starts[words].tolist(), block.ends[words].tolist(), strict=True)).decode())
                    left.append(b - a - len(words))
                rows = slice(block.first, block.first + len(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], batch.column("words_key")[rows], pa.array(texts, pa.string()), pa.array(left, pa.int64())],
                    names=["doc_id", "words_key", "kept_text", "n_removed"],
                )

    return map_batches(candidates, work, "doc_id long, words_key string, kept_text string, n_removed long")


def find_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """For every document, what is left without passages of `size` or more words from earlier ones.

    docs: doc_id and text; other columns are ignored. A window is judged on the texts as they
    are given, not on what is left of them. Null counts as the empty text. Rows that share a
    doc_id don't repeat each other. A row without doc_id loses nothing and takes nothing away.

    Returns doc_id, n_words, n_removed, words_key (SHA-256 of all its words joined by one space)
    and kept_text: the words that stay, joined by one space, or null where all stay.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    surveyed = write_through(survey(docs, size), "survey")
    long = surveyed.filter(F.col("doc_id").isNotNull() & (F.col("n_words") >= size))
    firsts = write_through(long.groupBy("words_key").agg(F.min("doc_id").alias("first")), "first-copies")
    entries = long.join(firsts.withColumnRenamed("first", "doc_id"), ["words_key", "doc_id"]).select("doc_id", "words_key", F.explode("anchors").alias("anchor"))
    shared = entries.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("anchor")
    wanted = entries.join(shared, "anchor").groupBy("doc_id", "words_key").agg(F.collect_set("anchor").alias("anchors"))
    candidates = write_through(docs.join(wanted, "doc_id"), "passage-candidates")
    met = write_through(candidate_windows(candidates, size), "windows")
    origin = met.groupBy("window").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last")).filter("origin < last").drop("last")
    repeated = met.join(origin, "window").filter("origin < doc_id").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    changed = write_through(cut(candidates.drop("anchors").join(repeated, "doc_id"), size), "cut-texts").dropDuplicates(["doc_id", "words_key"])
    copies = surveyed.drop("anchors").join(firsts, "words_key", "left").withColumn("copied", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)))
    return copies.join(changed, ["doc_id", "words_key"], "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        "words_key",
        F.when(F.col("copied"), "").otherwise(F.col("kept_text")).alias("kept_text"),
    )


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """docs with the text of every changed document replaced by the words that stay."""
    found = find_repeated_passages(docs, size).filter("n_removed > 0").groupBy("doc_id", "words_key").agg(F.max("kept_text").alias("kept_text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    own = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.sha2(words, 256).alias("words_key"))
    joined = own.join(found, ["doc_id", "words_key"], "left")
    return joined.select(*(F.coalesce("kept_text", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words, removed words and a digest of the rest, for passages of 50 words."""
    found = find_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.coalesce(F.sha2("kept_text", 256), "words_key").alias("kept_sha256"))
