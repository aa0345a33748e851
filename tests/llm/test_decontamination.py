import hashlib
import re

import numpy as np
import pytest

from shadowsync.llm.decontamination import contaminated_documents, find_benchmark_passages, remove_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, benchmark, length=10):
    """The places of the hit words and the items, trying every item at every place."""
    own, hit, items = words(text), set(), set()
    for item, passage in benchmark:
        w = words(passage)
        n = min(len(w), length)
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else ()
        places = [i for i in range(len(own) - n + 1) if tuple(own[i : i + n]) in windows]
        hit.update(p for i in places for p in range(i, i + n))
        items.update([str(item)] if places and item is not None else [])
    return len(own), sorted(hit), sorted(items)


BENCHMARK = [(1, "Alpha beta gamma delta epsilon zeta"), (20, "beta gamma delta, epsilon"), (3, "Éa été"), (4, None), (5, " .. "), (6, "solo"), (None, "no name at all here"), (7, "Alpha beta gamma delta epsilon zeta")]
TEXTS = [
    None, "", "...", "solo", "(Solo)", "x solo", "alpha BETA gamma; delta epsilon zeta eta", "beta gamma delta epsilon", "éa été", "Éa été, Éa  été!", "no name at all here",
    "clean text of many words which nobody needs to cut", "alpha beta gamma delta alpha beta gamma delta epsilon zeta. beta gamma delta epsilon; end ", "\x00solo\x7fsolo\n", "İstanbul solo ΟΔΟΣ",
]


def made_up():
    """Texts of few different words, so that many windows start alike and overlap."""
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(rng.choice(["a", "b", "C"], n))
    return [(100 + i, draw(60)) for i in range(20)], [(50 + i, draw(rng.integers(1, 14))) for i in range(12)]


@pytest.mark.parametrize("windows_at_once", [4, 1_000_000])
def test_matches_trying_every_place(spark, windows_at_once):
    more_texts, more_items = made_up()
    docs, benchmark = [*enumerate(TEXTS), (None, "solo"), (3, "solo"), (3, "other text"), *more_texts], BENCHMARK + more_items
    found = find_benchmark_passages(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, words string"), spark.createDataFrame(benchmark, "item_id long, text string"), 4, windows_at_once
    ).collect()
    places = lambda spans: [i for a, b in spans or () for i in range(a, b)]
    expected = [(d, *search(text, benchmark, 4)) for d, text in docs]
    assert sorted(map(str, ((r.doc_id, r.n_words, places(r.spans), r["items"] or []) for r in found))) == sorted(map(str, expected))


def test_removal(spark):
    docs = spark.createDataFrame([(d, 7, text) for d, text in enumerate(TEXTS)], "doc_id int, key int, text string")
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    cut = remove_benchmark_passages(docs, benchmark, length=4)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    for doc_id, text in enumerate(TEXTS):
        own, hit, _ = search(text, BENCHMARK, 4)
        assert words(left[doc_id]) == [w for i, w in enumerate(words(text)) if i not in hit]
        assert hit or left[doc_id] == text
    assert left[4] == "(" and left[6] == "eta"
    kept = remove_benchmark_passages(docs, benchmark, whole_documents=True, length=4)
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, text in enumerate(TEXTS) if not search(text, BENCHMARK, 4)[1]]


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame(BENCHMARK, "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert [(r.n_words, r.spans) for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()] == [(2, None)]


def test_documents(spark, small_dir):
    docs, benchmark = (list(map(tuple, spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect())) for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = []
    for doc_id, text in docs:
        n, hit, items = search(text, benchmark)
        expected.append((doc_id, n, len(hit), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bool(hit)))
    found = sorted(map(tuple, contaminated_documents(spark, small_dir).collect()))
    assert found == sorted(expected) and 0 < sum(row[-1] for row in found) < len(found)
