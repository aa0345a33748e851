"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each; the product of two
vectors weighs the pair. So an insult next to the name of a group can count for more than both
do alone. Terms are the distinct words of a text in lower case, hashed to a fixed number of
slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shadowsync.llm.language_id import is_held_out
from shadowsync.llm.words import NON_LETTERS, text_column, word_blocks

#: Slots that terms are hashed to.
SLOTS = 1 << 18


def term_slots(texts: pa.LargeStringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some consecutive texts: the first one's row, their distinct slots in a row, and where each begins."""
    for block in word_blocks(texts, fold_case=True, parting=NON_LETTERS):
        text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        both = np.unique(text * SLOTS + (block.hashes % np.uint64(SLOTS)).astype(np.int64))
        yield block.first, both % SLOTS, np.searchsorted(both // SLOTS, np.arange(len(block) + 1))


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]], along the first axis."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        v = self.factors[slots]
        pairs = 0.5 * (sum_runs(v, bounds) ** 2 - sum_runs(v**2, bounds)).sum(axis=1)
        return self.bias + sum_runs(self.weights[slots], bounds) + pairs


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def telling_slots(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, least_texts: int = 5, deviations: float = 4.0) -> np.ndarray:
    """For every slot: is it in `least_texts` or more, and toxic ones are unusually many or few among them?"""
    texts = np.bincount(slots, minlength=SLOTS)
    bad, share = np.bincount(slots, np.repeat(toxic, np.diff(bounds)), SLOTS), toxic.mean() if len(toxic) else 0.0
    return (texts >= least_texts) & (np.abs(bad - texts * share) >= deviations * np.sqrt(texts * share * (1 - share)))


def telling_in_company(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, telling: np.ndarray, least_texts: int = 5, deviations: float = 4.0) -> np.ndarray:
    """For every slot: does it tell toxic texts apart among those that have some telling slot?

    Judged by the likelihood ratio, which also holds for the few texts that have both.
    """
    found, text = np.zeros(SLOTS, dtype=bool), np.repeat(np.arange(len(toxic)), np.diff(bounds))
    common, place = np.unique(slots, return_inverse=True)
    order = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[order], np.arange(len(common) + 1))
    for i in np.flatnonzero(telling[common]):
        there = np.zeros(len(toxic), dtype=bool)
        there[text[order[starts[i] : starts[i + 1]]]] = True
        share, own = toxic[there].mean(), there[text]
        if 0 < share < 1:
            texts, bad = np.bincount(place[own], minlength=len(common)), np.bincount(place[own], toxic[text[own]], len(common))
            part = lambda n, expected: n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-9))
            ratio = 2 * (part(bad, texts * share) + part(texts - bad, texts * (1 - share)))
            found[common[(texts >= least_texts) & (ratio >= deviations**2)]] = True
    return found


def train(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, factors: int = 4, epochs: int = 40, batch: int = 256, seed: int = 7) -> FactorizationMachine:
    """Fit a machine to texts given by their slots, by AdaGrad on the logistic loss.

    Only telling slots get weights; the many chance words of the sample would hide them. Slots
    that tell only next to one of these get a vector, but no weight of their own.
    """
    telling = telling_slots(slots, bounds, toxic)
    used_slots = (telling | telling_in_company(slots, bounds, toxic, telling))[slots]
    slots, bounds = slots[used_slots], np.concatenate([[0], np.cumsum(used_slots)])[bounds]
    rng = np.random.default_rng(seed)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    factor = np.zeros((SLOTS, factors))
    factor[slots] = rng.standard_normal((len(slots), factors)) * 0.01
    machine = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(SLOTS), factor)
    seen_w, seen_v = np.full(SLOTS, 0.1), np.full((SLOTS, factors), 0.1)
    sizes = np.diff(bounds)
    for _ in range(epochs):
        order = rng.permutation(len(toxic))
        for rows in np.split(order, range(batch, len(order), batch)):
            own = np.concatenate([[0], np.cumsum(sizes[rows])])
            s = slots[np.arange(own[-1]) + np.repeat(bounds[:-1][rows] - own[:-1], sizes[rows])]
            used, place = np.unique(s, return_inverse=True)
            v = machine.factors[s]
            error = np.repeat(sigmoid(machine.logits(s, own)) - toxic[rows], sizes[rows])
            to_w = telling[used] * (np.bincount(place, error, len(used)) + 1e-3 * machine.weights[used])
            by_term = error[:, None] * (np.repeat(sum_runs(v, own), sizes[rows], axis=0) - v)
            to_v = np.stack([np.bincount(place, by_term[:, f], len(used)) for f in range(factors)], axis=1) + 1e-2 * machine.factors[used]
            seen_w[used] += to_w**2
            seen_v[used] += to_v**2
            machine.weights[used] -= 0.1 * to_w / np.sqrt(seen_w[used])
            machine.factors[used] -= 0.02 * to_v / np.sqrt(seen_v[used])
    return machine


def training_terms(docs: DataFrame, labels: DataFrame, at_most: int = 8000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots, bounds and labels for `train`, from about `at_most` labelled texts.

    The sample follows the hash of doc_id. Only the slots of its texts come to the driver.
    """
    known = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = at_most / max(known.count(), 1)
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << 40)) < F.lit(int(min(share, 1) * (1 << 40)))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, slots, bounds in term_slots(text_column(b.column("text"))):
                rows = len(bounds) - 1
                own = pa.array([slots[x:y].astype("<i4").tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(first, rows), b.column("toxic").slice(first, rows), own], names=["doc_id", "toxic", "slots"])

    labelled = docs.filter(drawn).select("doc_id", "text").join(known.filter(drawn), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text")
    rows = sorted(labelled.mapInArrow(terms, "doc_id long, toxic int, slots binary").collect())
    slots = [np.frombuffer(r.slots, dtype="<i4") for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in slots])]).astype(np.int64)
    return np.concatenate([*slots, np.zeros(0, dtype="<i4")]), bounds, np.array([r.toxic for r in rows], dtype=np.float64)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """docs with score (0 to 1) and predicted (1 if the score is 0.5 or more) added, or replaced.

    Reads nothing but text. A text that is null or has no word gets the machine's bias.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sigmoid(machine.logits(slots, bounds)) for _, slots, bounds in term_slots(text_column(b.column("text")))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.concatenate([*found, np.zeros(0)]))], names=[*b.schema.names, "score"])

    own = docs.drop("score", "predicted")
    scored = own.mapInArrow(score, T.StructType([*own.schema.fields, T.StructField("score", T.DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity; the machine learns from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~is_held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), train(*training_terms(docs, labels)))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
