"""Language identification with a bidirectional gated recurrent network over bytes.

One gated recurrent unit reads the bytes of a word forwards, another backwards. At every
position their two states give probabilities of the languages; a document's are the mean over
all positions of its words. The network is trained here, by backpropagation through time.

A word's probabilities do not depend on its neighbours, so each distinct word is read once,
together with all others of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shadowsync.llm.words import FOLDED, NON_LETTERS, WordBlock, WordMemory, text_column, word_blocks
from shadowsync.session import broadcast_if_small, map_batches

#: Longer words, as in scripts without spaces, are read in pieces of so many bytes.
PIECE_BYTES = 24


@dataclass
class Network:
    """Weights of both directions (index 0: forwards) and of the output layer.

    inputs: (2, 256, 3 * units), by byte; recurrent: (2, units, 3 * units); output: (2 * units
    + 1, languages), the last row its bias. Gates stand in the order update, reset, candidate.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], units: int, rng: np.random.Generator) -> Network:
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(languages, draw(2, 256, 3 * units), draw(2, units, 3 * units), draw(2 * units + 1, len(languages)))

    def run(self, pieces: np.ndarray, way: int, keep: bool = False) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """States of one direction for pieces (rows of bytes), and with `keep` what its gradient needs."""
        rows, length = pieces.shape
        units = self.recurrent.shape[1]
        state = np.zeros((rows, units), dtype=np.float32)
        states, kept = np.zeros((length, rows, units), dtype=np.float32), []
        for t in range(length) if way == 0 else reversed(range(length)):
            x, h = self.inputs[way][pieces[:, t]], state @ self.recurrent[way]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, : 2 * units] + h[:, : 2 * units]))
            update, reset = gates[:, :units], gates[:, units:]
            candidate = np.tanh(x[:, 2 * units :] + reset * h[:, 2 * units :])
            if keep:
                kept.append((t, state, update, reset, candidate, h[:, 2 * units :]))
            state = state + update * (candidate - state)
            states[t] = state
        return states, kept

    def label(self, pieces: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at every position: (length, rows, languages)."""
        states = np.concatenate([self.run(pieces, 0)[0], self.run(pieces, 1)[0]], axis=2)
        return softmax(states @ self.output[:-1] + self.output[-1])

    def gradients(self, pieces: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy of all positions, for inputs, recurrent and output."""
        rows, length = pieces.shape
        units = self.recurrent.shape[1]
        ways = [self.run(pieces, way, keep=True) for way in (0, 1)]
        states = np.concatenate([ways[0][0], ways[1][0]], axis=2)
        error = softmax(states @ self.output[:-1] + self.output[-1])
        error[:, np.arange(rows), languages] -= 1
        error /= rows * length
        output = np.concatenate([np.einsum("tru,trl->ul", states, error), error.sum((0, 1))[None]])
        from_output = error @ self.output[:-1].T
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        for way in (0, 1):
            back = np.zeros((rows, units), dtype=np.float32)
            for t, before, update, reset, candidate, h in reversed(ways[way][1]):
                back = back + from_output[t][:, way * units : (way + 1) * units]
                to_candidate = back * update * (1 - candidate**2)
                to_update = back * (candidate - before) * update * (1 - update)
                to_reset = to_candidate * h * reset * (1 - reset)
                into_h = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
                np.add.at(inputs[way], pieces[:, t], np.concatenate([to_update, to_reset, to_candidate], axis=1))
                recurrent[way] += before.T @ into_h
                back = back * (1 - update) + into_h @ self.recurrent[way].T
        return [inputs, recurrent, output]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True, initial=-np.inf))
    return x / x.sum(axis=-1, keepdims=True)


def by_length(block: WordBlock, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The given words in lower case (A-Z alone), cut into pieces, as (places in `words`, rows of bytes) of equal length."""
    lengths = block.ends[words] - block.starts[words]
    parts = -(-lengths // PIECE_BYTES)
    place = np.repeat(np.arange(len(words)), parts)
    nth = np.arange(len(place)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = block.starts[words][place] + nth * PIECE_BYTES
    sizes = np.minimum(block.ends[words][place] - starts, PIECE_BYTES)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for some in np.split(own, range(4096, len(own), 4096)):
            yield place[some], FOLDED[block.data[starts[some][:, None] + np.arange(size)]]


def train(texts: list[str], languages: list[str], units: int = 16, steps: int = 700, batch: int = 256, seed: int = 7) -> Network:
    """Fit a network to words of the texts, each labelled with its text's language.

    Every step takes words of one length; languages count alike however many texts they have.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    network = Network.fresh(names, units, rng)
    known: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    labels = np.searchsorted(names, languages)
    for block in word_blocks(text_column(pa.array(texts, pa.string())), fold_case=True, parting=NON_LETTERS):
        text_of = np.repeat(np.arange(len(block)), np.diff(block.bounds)) + block.first
        for place, pieces in by_length(block, np.arange(len(block.starts))):
            known.setdefault(pieces.shape[1], []).append((pieces, labels[text_of[place]]))
    groups = [(np.concatenate([p for p, _ in x]), np.concatenate([y for _, y in x])) for x in known.values()]
    if not groups:
        return network
    weights = np.array([p.size for p, _ in groups], dtype=float)
    shares = np.bincount(np.concatenate([y for _, y in groups]), minlength=len(names))
    chances = []
    for _, y in groups:
        chance = 1 / shares[y]
        chances.append(np.cumsum(chance / chance.sum()))
    parameters = [network.inputs, network.recurrent, network.output]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        g = rng.choice(len(groups), p=weights / weights.sum())
        chosen = np.minimum(np.searchsorted(chances[g], rng.random(batch)), len(groups[g][1]) - 1)
        rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for p, m, v, gradient in zip(parameters, first, second, network.gradients(groups[g][0][chosen], groups[g][1][chosen]), strict=True):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            p -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return network


def training_texts(docs: DataFrame, per_language: int = 400, characters: int = 1000) -> tuple[list[str], list[str]]:
    """A sample of labelled texts for `train`: about `per_language` passages of each language.

    A passage is at most `characters` long and starts anywhere in its text. The sample follows
    the hash of doc_id, so it is the same in every run.
    """
    labelled = docs.filter("lang <> 'und' AND length(text) > 0")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(1 << 40)
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - characters, F.lit(0)) + 1)
    chosen = labelled.join(broadcast_if_small(counts, 10_000), "lang").filter(draw < F.lit(per_language) / F.col("texts"))
    rows = chosen.select("doc_id", "lang", F.col("text").substr((place + 1).cast("int"), F.lit(characters)).alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id or 0, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def identify_languages(docs: DataFrame, network: Network) -> DataFrame:
    """docs with lang_pred and score added (and replaced, if they are there).

    Reads nothing but text. lang_pred is the language with the highest mean probability over
    all positions, which is the score; it is `und`, with score 0, for a text that is null or
    has no letter, and null, with score 0, for other texts if the network knows no language.
    """
    names = network.languages

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, by_word = WordMemory(), np.zeros((0, len(names)), dtype=np.float32)
        for batch in batches:
            pooled = np.zeros((batch.num_rows, len(names)))
            for block in word_blocks(text_column(batch.column("text")), fold_case=True, parting=NON_LETTERS):
                words, place = block.distinct()
                numbers, new, forgotten = memory.new(block.hashes[words])
                found = np.zeros((len(new), len(names)), dtype=np.float32)
                for some, pieces in by_length(block, words[new]):
                    np.add.at(found, some, network.label(pieces).sum(axis=0))
                by_word = np.concatenate([by_word[: 0 if forgotten else None], found])
                sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(by_word[numbers[place]], axis=0, dtype=np.float64)])
                positions = np.concatenate([[0], np.cumsum(block.ends - block.starts)])[block.bounds]
                own = sums[block.bounds[1:]] - sums[block.bounds[:-1]]
                pooled[block.first : block.first + len(block)] = own / np.maximum(np.diff(positions), 1)[:, None]
            best_names = pa.array([names[i] for i in pooled.argmax(axis=1)] if names else [None] * len(pooled), pa.string())
            best = pa.array(pooled.max(axis=1, initial=0).clip(0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, best_names, best], names=[*batch.schema.names, "lang_pred", "score"])

    own = docs.drop("lang_pred", "score")
    added = T.StructType([*own.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return map_batches(own, label, added).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"),
        "score": F.when(letters, F.col("score")).otherwise(0.0),
    })


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; the network learns from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train(*training_texts(docs.filter(~is_held_out())))
    found = identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
