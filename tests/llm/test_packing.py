import zlib

import numpy as np
import pytest

from shadowsync.llm.packing import binary_lengths, pack_documents, packed_documents, read_vocabulary

# Texts made up for the test: odd spacing, letters beyond ASCII, special-token strings, nothing at all.
TEXTS = ["Hello  World, it's\n\tfine 123", "", None, "ΌΣΟΣ Σ. café café  x　y \x1cz", "<|endoftext|> a<|startoftext|>b", "word " * 9000, " ́a", "😀 they'll"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("word_bpe_49k.json")


def test_binary_lengths():
    assert binary_lengths(4096 * 2 + 7, 4096) == [4096, 4096, 4, 2, 1]
    assert binary_lengths(1, 8) == [1]


def test_pieces_join_to_the_tokenizers_ids(spark, vocabulary):
    from tokenizers import Tokenizer

    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra"), (0, TEXTS[0], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    found = pack_documents(docs, vocabulary, longest=64).collect()
    tokenizer = Tokenizer.from_buffer(vocabulary)
    for i, text in enumerate(TEXTS[1:], 1):
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces[:-1]]))
        assert all(r.length == 2**r.bucket <= 64 and r.doc_tokens == len(ids) for r in pieces)
    assert len({r.sequence_id for r in found}) == len(found)
    assert sum(r.length for r in found if r.doc_id == 0) == 2 * len(tokenizer.encode(TEXTS[0]).ids) + 2


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_checksums(spark, small_dir, vocabulary):
    from tokenizers import Tokenizer

    rows = packed_documents(spark, small_dir).collect()
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    tokenizer = Tokenizer.from_buffer(vocabulary)
    for r in rows[::17]:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], dtype="<u4").tobytes())
