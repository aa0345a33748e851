import numpy as np
import pytest

from shadowsync.llm.language_id import Network, document_languages, identify_languages, is_held_out, train


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    network = Network.fresh(["a", "b"], 3, rng)
    network.inputs, network.recurrent, network.output = (x.astype(np.float64) for x in (network.inputs, network.recurrent, network.output))
    pieces, labels = rng.integers(97, 100, (5, 4)).astype(np.uint8), rng.integers(0, 2, 5)
    loss = lambda: -np.log(network.label(pieces)[:, np.arange(5), labels]).mean()
    for weights, gradient in zip((network.inputs, network.recurrent, network.output), network.gradients(pieces, labels), strict=True):
        for at in [np.unravel_index(np.abs(gradient).argmax(), gradient.shape), tuple(n - 1 for n in weights.shape)]:
            kept = weights[at]
            weights[at] = kept + 1e-3
            above = loss()
            weights[at] = kept - 1e-3
            below = loss()
            weights[at] = kept
            assert (above - below) / 2e-3 == pytest.approx(gradient[at], abs=1e-3)


def test_odd_rows(spark):
    network = train(["aba abba baab", "xyx yxxy xyyx"] * 5, ["ab", "xy"] * 5, units=4, steps=150)
    rows = [(1, "abba " * 5000, "old"), (2, None, None), (3, "", None), (4, "12 !?", None), (None, "XYX", None), (5, "abbabaab" * 30, None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), network).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, None, 5)] == ["ab", "und", "und", "und", "xy", "ab"]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert identify_languages(empty, network).count() == 0
    untaught = identify_languages(spark.createDataFrame(rows[:2], "doc_id long, text string, lang_pred string"), train([], []))
    assert {r.doc_id: (r.lang_pred, r.score) for r in untaught.collect()} == {1: (None, 0), 2: ("und", 0)}


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").filter(is_held_out()).collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
