"""Packing of tokenised documents into training sequences without cutting waste.

A document of n tokens is split by the binary digits of n: as many full sequences as fit,
then one piece for each power of two in the rest. Every piece is a sequence of its own, so
none crosses documents and none is padded; sequences of one length stack into batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsync.llm.words import Growing, WordBlock, WordMemory, text_column, word_blocks
from shadowsync.session import map_batches


class WordEncoder:
    """Token ids of whole texts, from the ids of their distinct words.

    For tokenizers that drop white space and never join what it parts: then the ids of a
    text are those of its words in order, and each word is encoded once.
    """

    def __init__(self, vocabulary: bytes):
        # Spark has a task for each core, so more threads would only contend for them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.memory = Tokenizer.from_buffer(vocabulary), WordMemory()
        self.ids, self.offsets = Growing(dtype=np.uint32), Growing(0, dtype=np.int64)

    def encode(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of the block in a row, and where each text's ids begin."""
        words, place = block.distinct()
        numbers, new, forgotten = self.memory.new(block.hashes[words])
        if forgotten:
            self.ids.cut(0)
            self.offsets.cut(1)
        if len(new):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(block.strings(words[new]), add_special_tokens=False)]
            self.offsets.add(self.ids.size + np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found))))
            self.ids.add(np.array(list(chain.from_iterable(found)), dtype=np.uint32))
        offsets = self.offsets.room
        first = offsets[numbers]
        sizes = (offsets[numbers + 1] - first)[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(before[-1]) + np.repeat(first[place] - before[:-1], sizes)
        return self.ids.room[source], before[block.bounds]


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> WordEncoder:
    return WordEncoder(vocabulary)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """The powers of two, largest first and none above `longest`, that add up to `tokens`."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, vocabulary: bytes, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of token ids, each a power of two long, at most `longest`.

    docs: doc_id and text; other columns are ignored. A null text is empty, and an empty text
    is the end token alone. Rows that share a doc_id or have none are packed one by one.
    vocabulary: the JSON of a tokenizer that drops white space.
    longest: a power of two.

    Returns doc_id, start (ids of its document before this piece), length, ids (little-endian
    32-bit), doc_tokens, sequence_id (unique), offset (0: a piece begins its sequence) and
    bucket (the power of two; sequences of a bucket form batches without padding).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for block in word_blocks(text_column(batch.column("text"))):
                ids, bounds = encoder.encode(block)
                rows, starts, lengths, pieces, totals = [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    own = ids[a:b].astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                    start = 0
                    for length in binary_lengths(b - a + 1, longest):
                        rows.append(block.first + i)
                        starts.append(start)
                        lengths.append(length)
                        pieces.append(own[4 * start : 4 * (start + length)])
                        totals.append(b - a + 1)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = map_batches(texts, pack, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "bucket": F.log2("length").cast("int")})


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, each with a CRC-32 of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack_documents(docs, read_vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")
