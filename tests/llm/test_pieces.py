import os

import pytest

from shadowsync.llm.pieces import MARK, decode_pieces, document_pieces, encode_pieces, read_pieces

# Made up for the test: spacing, scripts, characters that no piece covers, and nothing.
TEXTS = ["Hello world", "  two  spaces ", "line\nbreak\ttab", "naïve café Ünïcödé", "日本語テキスト", "😀👩‍👩‍👧 \x00\x7f", "", None, "internationalization " * 3000, "x" * 300, " "]


@pytest.fixture(scope="module")
def model():
    return read_pieces()


def unigram_processor(model):
    """SentencePiece's own unigram encoder over the same pieces and scores."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores, strict=True):
        piece.score = score
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def test_round_trip_and_best_score(spark, model):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)] + [(None, "again", "old")] * 2, "doc_id long, text string, ids string")
    found = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(found) == len(TEXTS) + 2 and all(r.decoded == (r.text or "") for r in found)
    other = unigram_processor(model)
    score = lambda ids: sum(model.unknown if model.first_byte <= i < model.first_byte + 256 else model.scores[i] for i in ids)
    for r in found:
        if r.text and r.text[0] != " ":
            assert score(r.ids) == pytest.approx(score(other.encode(r.text)), rel=1e-5), r.text[:40]


def test_against_all_cuts(model):
    import numpy as np

    known = {p: s for i, (p, s) in enumerate(zip(model.pieces, model.scores, strict=True)) if p and not model.first_byte <= i < model.first_byte + 256}

    def best(word):
        return max((known[word[:i]] + best(word[i:]) for i in range(1, len(word) + 1) if word[:i] in known), default=-np.inf) if word else 0

    for word in (f"{MARK}thetion", f"{MARK}erheit", f"{MARK}abcabca"):
        (ids,) = model.cut(np.frombuffer(word.encode(), dtype=np.uint8)[None])
        assert sum(model.scores[ids]) == pytest.approx(best(word.encode()))


def test_documents(spark, small_dir):
    rows = document_pieces(spark, small_dir).collect()
    assert len(rows) == 200 and all(r.restored for r in rows)


def test_empty_table(spark, model):
    assert decode_pieces(encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model), model).count() == 0
