import hashlib
import re

import numpy as np

from shadowsync.llm.passages import find_repeated_passages, remove_repeated_passages, repeated_passages, sliding_minimum

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    """doc_id -> (words, removed words, text that stays), by a table of every window."""
    words = {d: WORD.findall(t or "") for d, t in rows}
    origin = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            origin.setdefault(tuple(words[d][i : i + size]), d)
    found = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if origin[tuple(w[i : i + size])] < d for j in range(i, i + size)}
        found[d] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return found


def test_sliding_minimum():
    values = np.random.default_rng(1).integers(0, 100, 50)
    for width in (1, 7, 50):
        assert sliding_minimum(values, width).tolist() == [values[i : i + width].min() for i in range(51 - width)]
    assert len(sliding_minimum(values, 51)) == 0


def test_matches_a_table_of_all_windows(spark):
    # Made-up texts that share passages of many lengths at many places.
    rng = np.random.default_rng(8)
    source = [f"s{i}" for i in range(300)]
    rows = []
    for d in range(60):
        parts = []
        for _ in range(rng.integers(1, 4)):
            a = rng.integers(0, 280)
            parts += [f"own{rng.integers(10**9)}" for _ in range(rng.integers(0, 12))] + source[a : a + rng.integers(1, 40)]
        rows.append((int(rng.permutation(60)[0]) * 100 + d, ("\n" if d % 2 else "  ").join(parts)))
    rows += [(7001, "x " * 200), (7002, "x " * 15), (7003, None), (7004, ""), (7005, " ".join(source)), (7006, "\t".join(source)), (7007, "é " * 9)]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, n_words int")
    expected = brute_force(rows, 10)
    for r in find_repeated_passages(docs, 10).collect():
        words, gone, text = expected[r.doc_id]
        assert (r.n_words, r.n_removed) == (words, gone)
        assert text == r.kept_text if gone else r.kept_text is None
    left = {r.doc_id: r for r in remove_repeated_passages(docs, 10).collect()}
    assert len(left) == len(rows) and left[7001].n_words == 0
    assert all(left[d].text == (expected[d][2] if expected[d][1] else t) for d, t in rows)


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text), (None, text), (5, text), (5, text), (6, text)]
    found = find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("5", 0), ("5", 0), ("6", 30), ("None", 0), ("None", 0)]
    assert find_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), 10).count() == 0


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = brute_force(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect(), 50)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, folder).collect()}
    assert found == {d: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, (n, gone, t) in expected.items()}
    assert any(gone for _, gone, _ in found.values())
