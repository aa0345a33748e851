"""Document fingerprints from spot signatures.

A spot is a common word, such as an article. Its signature is the chain of the next content
words after it. Running text is full of spots while lists, menus and other boilerplate have few,
so the set of a document's signatures stands for its prose. Two sets are compared by Jaccard
similarity. Sets can only be alike if their sizes are: `length_class` parts documents by the
size of their sets, such that similar ones are in the same or in neighbouring classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsync.llm.words import NON_LETTERS, WordBlock, sequence_hashes, text_column, word_blocks

#: Common words of English, German, French and Spanish.
SPOT_WORDS = (
    "a an and are as at be but by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au aux avec ce dans des du elle en est et la le les par pas pour que qui sur un une "
    "al como con de del el es las los no para por se su una y"
).split()

#: Content words in a signature.
CHAIN = 2

#: Documents this alike are in the same or in neighbouring length classes.
ALIKE = 0.8


def _spot_hashes() -> np.ndarray:
    (block,) = word_blocks(text_column(pa.array([" ".join(SPOT_WORDS)])), fold_case=True, parting=NON_LETTERS)
    return np.unique(block.hashes)


def signature_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text its distinct signatures as sorted 32-bit numbers.

    A text with words but without a full chain has one signature, of all its words.
    """
    spots, found = _spot_hashes(), []
    for block in word_blocks(text_column(pa.array(texts, pa.large_string())), fold_case=True, parting=NON_LETTERS):
        found += _block_sets(block, spots)
    return found


def _block_sets(block: WordBlock, spots: np.ndarray) -> Iterator[np.ndarray]:
    common = np.isin(block.hashes, spots)
    at, content = np.flatnonzero(common), np.flatnonzero(~common)
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    following = np.searchsorted(content, at)
    full = following + CHAIN <= len(content)
    at, following = at[full], following[full]
    full = content[following + CHAIN - 1] < ends[at]
    at, following = at[full], following[full]
    chain = np.stack([block.hashes[at], *(block.hashes[content[following + i]] for i in range(CHAIN))], axis=1).ravel()
    starts = np.arange(len(at)) * (CHAIN + 1)
    signatures = (sequence_hashes(chain, starts, starts + CHAIN + 1) >> np.uint64(32)).astype(np.uint32)
    whole = (sequence_hashes(block.hashes, block.bounds[:-1], block.bounds[1:]) >> np.uint64(32)).astype(np.uint32)
    own = np.searchsorted(at, block.bounds)
    for i, (a, b) in enumerate(zip(own[:-1].tolist(), own[1:].tolist(), strict=True)):
        yield np.unique(signatures[a:b]) if b > a else whole[i : i + (block.bounds[i + 1] > block.bounds[i])]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets; two empty sets are equal."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    together = np.sort(np.concatenate([one, other]))
    common = int((together[1:] == together[:-1]).sum())
    return common / (len(together) - common)


def length_class(size: int) -> int:
    return int(np.log(max(size, 1)) / -np.log(ALIKE))


def in_order(docs: DataFrame, ranges: int) -> DataFrame:
    """docs dealt out by ranges of doc_id, in order, each range followed by the first document of the next.

    Adds range and next_range, which is true for the document borrowed from the next range. The
    driver sees `ranges` numbers at most.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    cuts = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 10000).alias("cuts")).first().cuts or []
    own = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < key)) if cuts else F.lit(0)
    dealt = docs.select("doc_id", "text", key.alias("key"), own.cast("int").alias("range"))
    firsts = [tuple(r) for r in dealt.groupBy("range").agg(F.min("key")).collect()]
    firsts.sort()
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    borrowed = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("key")] if before else F.lit(None).cast("int")
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("next_range")), F.struct(borrowed.alias("range"), F.lit(True).alias("next_range")))
    rows = dealt.select("doc_id", "text", "key", F.explode(places).alias("place")).filter("place.range IS NOT NULL").select("doc_id", "text", "key", "place.*")
    return rows.repartition(ranges, "range").sortWithinPartitions("range", "next_range", "key", F.xxhash64("text")).drop("key")


def fingerprint_documents(docs: DataFrame, ranges: int = 64) -> DataFrame:
    """Fingerprints of all documents, each tried on an edited copy and on the next document.

    docs: doc_id and text; other columns are ignored. Null counts as the empty text. The next
    document is the one with the next larger doc_id, after the last the first; a null doc_id is
    less than any other, and rows that share one stand in a fixed order. In the edited text the
    last quarter is replaced by as much of the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (the signatures in
    hexadecimal), near_edited and near_next (0 to 1), and length_class.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "length_class"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = [t or "" for t in some.column("text").to_pylist()]
                new = zip(some.column("doc_id").to_pylist(), texts, some.column("range").to_pylist(), some.column("next_range").to_pylist(), signature_sets(texts), strict=True)
                rows = held + list(new)
                held = rows[-1:]
                pairs = [(x, y) for x, y in zip(rows, rows[1:], strict=False) if not x[3]]
                edited = [x[1][: len(x[1]) - len(x[1]) // 4] + y[1][: len(x[1]) // 4] for x, y in pairs]
                sets = signature_sets(edited)
                out = [
                    (x[0], len(x[1]), hashlib.sha256(e.encode()).hexdigest(), x[4].tobytes().hex(), s.tobytes().hex(), likeness(x[4], s), likeness(x[4], y[4]), length_class(len(x[4])))
                    for (x, y), e, s in zip(pairs, edited, sets, strict=True)
                ]
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=names)

    rows = in_order(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ranges)
    return rows.mapInArrow(work, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, length_class int")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document, and how it stands an edit."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
