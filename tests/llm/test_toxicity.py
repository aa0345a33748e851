import numpy as np
import pyarrow as pa

from shadowsync.llm.language_id import is_held_out
from shadowsync.llm.toxicity import SLOTS, FactorizationMachine, document_toxicity, score_toxicity, sigmoid, term_slots, train
from shadowsync.llm.words import text_column


def slots_of(texts):
    found = list(term_slots(text_column(pa.array(texts, pa.string()))))
    assert len(found) == 1
    return found[0][1:]


def test_pairs_count_for_more_than_their_terms():
    # Made up for the test: "red" and "blue" are harmless alone and bad together.
    rng = np.random.default_rng(3)
    texts = [" ".join([w for w, there in (("red", a), ("blue", b)) if there] + [f"filler{rng.integers(50)}"]) for a, b in rng.integers(0, 2, (800, 2))]
    slots, bounds = slots_of(texts)
    machine = train(slots, bounds, np.array([float("red" in t and "blue" in t) for t in texts]))
    scores = sigmoid(machine.logits(*slots_of(["red here", "blue here", "red blue here", "here"])))
    assert (scores >= 0.5).tolist() == [False, False, True, False]


def test_a_term_that_counts_only_in_a_pair():
    # Made up for the test: of 400 texts with "group", 60 are toxic where 44 are expected, but all 50 that also have "insult".
    kinds = [("group insult", 50, 50), ("group", 350, 10), ("insult", 450, 180), ("", 3150, 200)]
    rng = np.random.default_rng(3)
    texts = [f"{words} filler{rng.integers(500)}" for words, n, _ in kinds for _ in range(n)]
    toxic = np.concatenate([np.arange(n) < bad for _, n, bad in kinds]).astype(float)
    machine = train(*slots_of(texts), toxic)
    scores = sigmoid(machine.logits(*slots_of(["group insult", "group", "insult", "other"])))
    assert (scores >= 0.5).tolist() == [True, False, False, False] and scores[0] > scores[2] + 0.2


def test_logits_match_the_definition():
    rng = np.random.default_rng(5)
    machine = FactorizationMachine(0.3, rng.standard_normal(SLOTS), rng.standard_normal((SLOTS, 3)))
    slots, bounds = slots_of(["One two, three one", "", "TWO"])
    assert len(slots) == 4
    own = slots[:3]
    pairs = sum(machine.factors[a] @ machine.factors[b] for i, a in enumerate(own) for b in own[i + 1 :])
    assert np.allclose(machine.logits(slots, bounds), [0.3 + machine.weights[own].sum() + pairs, 0.3, 0.3 + machine.weights[slots[3]]])


def test_odd_rows(spark):
    machine = train(np.zeros(0, dtype=int), np.zeros(1, dtype=int), np.zeros(0))
    rows = [(1, None, "x"), (None, "", "x"), (2, "word " * 50000, None)]
    found = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), machine).collect()
    assert len(found) == 3 and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in found)
    assert score_toxicity(spark.createDataFrame([], "doc_id long, text string"), machine).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).filter(is_held_out()).join(labels, "doc_id").collect()
    right = sum(r.toxic == r.predicted for r in rows)
    caught = [r.predicted for r in rows if r.toxic]
    assert right / len(rows) > 0.96 and sum(caught) / len(caught) > 0.75
