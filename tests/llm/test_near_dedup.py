import re

import numpy as np

from shadowsync.llm import near_dedup
from shadowsync.llm.components import connected_components
from shadowsync.llm.near_dedup import confirm, find_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, words, percent=80):
    """doc_id -> (n_shingles, component_id), comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (common := len(sets[a] & sets[b])) and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {d: (len(sets[d]), top(d)) for d in ids}


def test_components(spark):
    rng = np.random.default_rng(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, 500 + i) for i in range(1, 40)]
    some = [tuple(map(int, rng.integers(1000, 1060, 2))) for _ in range(40)]
    found = dict(connected_components(spark.createDataFrame(chain + star + some, "a long, b long")).collect())
    assert {found[i] for i in range(100, 161)} == {100} and {found[i] for i in range(500, 540)} == {500}
    for a, b in some:
        if a != b:
            assert found[a] == found[b] <= min(a, b)


def test_matches_all_pairs(spark):
    # Made-up texts: edited copies of a few originals, exact copies, and odd ones.
    rng = np.random.default_rng(4)
    rows = []
    for g in range(4):
        original = [f"w{rng.integers(400)}" for _ in range(60)]
        for _ in range(25):
            copy = list(original)
            for at in rng.integers(0, 60, rng.integers(0, 5)):
                copy[at] = f"edit{rng.integers(10**6)}"
            rows.append((int(rng.integers(10**9)), " ".join(copy)))
    rows += [(7, "One two"), (8, "one  TWO"), (9, "one"), (10, ""), (11, None), (12, " \n"), (13, "É é"), (14, "é é"), (15, "a b c d"), (16, "a b c d e")]
    rows.append((17, rows[0][1]))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, node string")
    for words in (2, 5):
        expected = brute_force(rows, words)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_duplicates(docs, words).collect()}
        assert found == expected


def test_pairs_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    # Made-up copies of one text, each edited in up to a tenth of its words, and all with one passage of a few.
    rng = np.random.default_rng(6)
    original, passages = [f"w{i}" for i in range(120)], [" ".join(f"p{i}x{j}" for j in range(12)) for i in range(3)]

    def compared(copies):
        rows = []
        for i in range(copies):
            copy = list(original)
            for at in rng.integers(0, 120, rng.integers(0, 13)):
                copy[at] = f"edit{rng.integers(10**6)}"
            rows.append((i, " ".join([*copy, passages[i % 3]])))
        pairs = []
        monkeypatch.setattr(near_dedup, "confirm", lambda found, *rest: pairs.append(found.count()) or confirm(found, *rest))
        assert {r.doc_id: r.component_id for r in find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()} == {d: c for d, (_, c) in brute_force(rows, 2).items()}
        return sum(pairs)

    small, large = compared(100), compared(200)
    assert large < 3 * small and large < 200 * 199 / 8


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A b c")]
    found = sorted(map(tuple, find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == sorted([(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] + [(None, 1, None, True)] * 2, key=str)
    assert find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, small_dir).collect()} == brute_force(rows, 2)
