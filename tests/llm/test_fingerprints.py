import hashlib

import numpy as np
import pytest

from shadowsync.llm.fingerprints import document_fingerprints, fingerprint_documents, likeness, signature_sets


def test_signatures():
    a, b, c, d, e = signature_sets(["The quick fox ran to town", "menu: the QUICK fox; ran to", "no chain", "", "the end"])
    assert len(a) == 1 and a.tolist() == b.tolist()
    assert len(c) == 1 and len(d) == 0 and len(e) == 1
    assert likeness(a, c) == 0 and likeness(d, d) == 1 and likeness(a, d) == 0
    assert likeness(np.array([1, 2, 3]), np.array([2, 3, 4])) == 0.5


@pytest.mark.parametrize("ranges", [1, 5])
def test_next_document_and_edit(spark, ranges):
    rows = [(i * 7 % 41, f"é{i} the fox number{i} runs to the hill{i} " * (i % 5)) for i in range(40)] + [(50, None), (None, "first of all"), (51, "x" * 30000)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, range int")
    found = {r.doc_id: r for r in fingerprint_documents(docs, ranges).collect()}
    assert len(found) == len(rows)
    order = sorted(((d, t or "") for d, t in rows), key=lambda r: -1 if r[0] is None else r[0])
    for (d, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        own, changed, other = signature_sets([text, edited, after])
        assert (found[d].n_chars, found[d].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[d].near_edited, found[d].near_next) == (likeness(own, changed), likeness(own, other))


def test_single_and_no_document(spark):
    (only,) = fingerprint_documents(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).collect()
    assert only.edited_sha256 == hashlib.sha256(b"abca").hexdigest() and only.near_next == 1
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edits_are_told_from_other_documents(spark, small_dir):
    rows = document_fingerprints(spark, small_dir).collect()
    assert len(rows) == 200
    long = [r for r in rows if r.n_chars > 500]
    assert np.mean([r.near_edited for r in long]) > 0.5 > 0.1 > np.median([r.near_next for r in long])
