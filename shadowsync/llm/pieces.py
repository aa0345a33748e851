"""Encoding of texts into subword pieces and back, by the unigram model.

A text is cut into the pieces whose log probabilities add up to the most (Viterbi's algorithm).
Spaces are written as a mark in front of words; characters without a piece are written as bytes.
The pieces stand in a double-array trie: numpy arrays in which many words are followed at once.
No piece reaches across the start of a word, so the best cut of a text is that of its words, and
each distinct word is cut once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shadowsync.llm.words import WordMemory, blocks, byte_spans, span_hashes, text_column

MARK = "▁"


@dataclass
class Trie:
    """From state s, byte b leads to t = base[s] + b if check[t] == s. piece[t] is the piece that ends there, or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> Trie:
        children: list[dict[int, int]] = [{}]
        ends = {}
        for text, number in pieces.items():
            node = 0
            for b in text:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            ends[node] = number
        size = 2 * len(children) + 512
        base, check, piece = np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32), np.full(size, -1, dtype=np.int32)
        taken = np.zeros(size, dtype=bool)
        taken[0], free, top, waiting = True, 1, 1, [(0, 0)]
        while waiting:
            node, state = waiting.pop()
            if not children[node]:
                continue
            keys = np.array(sorted(children[node]))
            while taken[free]:
                free += 1
            if top + 512 > len(taken):
                more = len(taken)
                base, taken = np.pad(base, (0, more)), np.pad(taken, (0, more))
                check, piece = (np.pad(x, (0, more), constant_values=-1) for x in (check, piece))
            # A gap near the first free place, or else the end, where all places are free.
            low, end = max(free - int(keys[0]), 1), max(top - int(keys[0]), 1)
            at = next((a for a in range(low, min(low + 8, end)) if not taken[a + keys].any()), end)
            top = max(top, at + int(keys[-1]) + 1)
            base[state] = at
            taken[at + keys] = True
            check[at + keys] = state
            for b in keys.tolist():
                child = children[node][b]
                piece[at + b] = ends.get(child, -1)
                waiting.append((child, at + b))
        return cls(base, check, piece)


@dataclass
class PieceModel:
    """pieces: the bytes of each id, empty for those that stand for no text. scores: log probabilities.

    first_byte: the id of byte 0; the other 255 follow it.
    """

    pieces: list[bytes]
    scores: np.ndarray
    first_byte: int

    def __post_init__(self) -> None:
        plain = {p: i for i, p in enumerate(self.pieces) if p and not self.first_byte <= i < self.first_byte + 256}
        self.trie = Trie.build(plain)
        #: What a character without a piece costs: less likely than any piece.
        self.unknown = float(self.scores.min()) - 10

    def cut(self, words: np.ndarray) -> list[list[int]]:
        """The best pieces of each word; words: rows of bytes, all of one length."""
        rows, length = words.shape
        trie, every = self.trie, np.arange(rows)
        best = np.full((rows, length + 1), -np.inf)
        best[:, 0] = 0
        start, piece = np.zeros((rows, length + 1), dtype=np.int32), np.full((rows, length + 1), -1, dtype=np.int32)
        lead = words >> 4
        size = np.where(lead < 12, 1, np.where(lead < 14, 2, np.where(lead == 14, 3, 4)))
        for i in range(length):
            own = every[(words[:, i] & 0xC0) != 0x80]
            if not len(own):
                continue
            state, single, from_here = np.zeros(len(own), dtype=np.int32), np.zeros(len(own), dtype=bool), own
            index = np.arange(len(own))
            for j in range(i, length):
                to = trie.base[state] + words[from_here, j]
                on = trie.check[to] == state
                from_here, index, state = from_here[on], index[on], to[on]
                if not len(state):
                    break
                found = trie.piece[state]
                ends = found >= 0
                r, p = from_here[ends], found[ends]
                single[index[ends]] |= size[r, i] == j + 1 - i
                score = best[r, i] + self.scores[p]
                better = score > best[r, j + 1]
                r = r[better]
                best[r, j + 1], start[r, j + 1], piece[r, j + 1] = score[better], i, p[better]
            r = own[~single]
            end = np.minimum(i + size[r, i], length)
            score = best[r, i] + self.unknown
            better = score > best[r, end]
            r, end = r[better], end[better]
            best[r, end], start[r, end], piece[r, end] = score[better], i, -1
        found = []
        for word, begins, ids in zip(words.tolist(), start.tolist(), piece.tolist(), strict=True):
            at, own = length, []
            while at:
                own += [ids[at]] if ids[at] >= 0 else [self.first_byte + b for b in reversed(word[begins[at] : at])]
                at = begins[at]
            found.append(own[::-1])
        return found


def read_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> PieceModel:
    """Pieces of a SentencePiece file from `folder`, by default the one that TOKENIZER_DIR names.

    A file made by pair merging holds ranks, not probabilities. Then a piece's probability is
    taken from its rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        model = SentencePieceProcessor(model_proto=file.read())
    ids = range(model.get_piece_size())
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    pieces = [b"" if special(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).encode() for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        weights = 1 / (1 - scores)
        scores = np.log(weights / weights.sum())
    return PieceModel(pieces, scores, next(i for i in ids if model.is_byte(i)))


@lru_cache(maxsize=2)
def _model(pieces: tuple[bytes, ...], scores: bytes, first_byte: int) -> PieceModel:
    return PieceModel(list(pieces), np.frombuffer(scores), first_byte)


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids") -> DataFrame:
    """docs with the column `ids` added or replaced: the piece ids of each whole text. Null and empty texts have none."""
    given = (tuple(model.pieces), model.scores.astype(np.float64).tobytes(), model.first_byte)
    mark = np.frombuffer(MARK.encode(), dtype=np.uint8)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, memory, flat, offsets = _model(*given), WordMemory(), np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        for batch in batches:
            everything, spans = byte_spans(text_column(batch.column("_marked")))
            for first, last in blocks(spans):
                data, cuts = everything[spans[first] : spans[last]], spans[first : last + 1] - spans[first]
                marked = np.zeros(len(data) + 3, dtype=bool)
                marked[3 : len(data) + 1] = (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]) if len(data) > 2 else False
                opens = marked[3:] & ~marked[:-3]
                opens[cuts[cuts < len(data)]] = True
                starts = np.flatnonzero(opens)
                ends = np.append(starts[1:], len(data))[: len(starts)]
                hashes = span_hashes(data, starts, ends)
                _, chosen, place = np.unique(hashes, return_index=True, return_inverse=True)
                numbers, new, forgotten = memory.new(hashes[chosen])
                if forgotten:
                    flat, offsets = flat[:0], offsets[:1]
                found: list[list[int]] = [[]] * len(new)
                lengths = (ends - starts)[chosen[new]]
                for length in np.unique(lengths).tolist():
                    same = np.flatnonzero(lengths == length)
                    for some in np.split(same, range(4096, len(same), 4096)):
                        for i, x in zip(some.tolist(), own.cut(data[starts[chosen[new[some]]][:, None] + np.arange(length)]), strict=True):
                            found[i] = x
                offsets = np.concatenate([offsets, offsets[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
                flat = np.concatenate([flat, np.array([i for x in found for i in x], dtype=np.int32)])
                entry = numbers[place]
                sizes = offsets[entry + 1] - offsets[entry]
                before = np.concatenate([[0], np.cumsum(sizes)])
                out = flat[np.arange(before[-1]) + np.repeat(offsets[entry] - before[:-1], sizes)]
                rows = pa.ListArray.from_arrays(pa.array(before[np.searchsorted(starts, cuts)], pa.int32()), pa.array(out, pa.int32()))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], rows], names=[*batch.schema.names[:-1], ids])

    kept = docs.select(*(c for c in docs.columns if c != ids))
    marked = F.when(F.length(text) > 0, F.concat(F.lit(MARK), F.translate(text, " ", MARK)))
    return docs.select(*kept.columns, marked.alias("_marked")).mapInArrow(work, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_pieces(docs: DataFrame, model: PieceModel, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """docs with the column `text` added or replaced: what the ids stand for, marks turned back into spaces.

    Ids that stand for no text are skipped; bytes that are no UTF-8 become the replacement character.
    """
    lengths = np.array([len(p) for p in model.pieces], dtype=np.int64)
    begins, everything = np.concatenate([[0], np.cumsum(lengths)])[:-1], np.frombuffer(b"".join(model.pieces), dtype=np.uint8)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.column(ids):
                own = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, dtype=np.int32)
                sizes = lengths[own]
                before = np.cumsum(sizes) - sizes
                raw = everything[np.arange(sizes.sum()) + np.repeat(begins[own] - before, sizes)].tobytes()
                texts.append(raw.decode(errors="replace").replace(MARK, " ")[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    kept = docs.select(*(c for c in docs.columns if c != text))
    return kept.mapInArrow(work, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    model = read_pieces()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))
