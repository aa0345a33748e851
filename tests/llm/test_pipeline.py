import pytest

from corpus_pipeline import STAGES, keep_known_languages, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_rows(spark, small_dir):
    passage = " ".join(f"word{i}" for i in range(60))
    base = " ".join(f"other{i}" for i in range(40))
    one, two = (" ".join(f"{x}{i}" for i in range(45)) for x in ("alpha", "beta"))
    rows = [(1, f"{one} {passage}"), (2, f"{two} {passage} delta"), (3, "same text"), (4, "same text"), (4, "same text"), (5, None), (6, ""), (7, "123"), (8, base), (9, base + " end"), (None, "no id here")]
    docs = spark.createDataFrame([(d, t, "en", None, None) for d, t in rows], COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = sorted((str(r.doc_id), r.text) for r in docs.collect())
    assert left == sorted([("1", rows[0][1]), ("2", f"{two} delta"), ("4", "same text"), ("8", base), ("None", "no id here")])


def test_stages_on_an_empty_table(spark, small_dir):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0


def test_run(spark, small_dir):
    packed = run(spark, small_dir)
    assert 100 < packed.select("doc_id").distinct().count() < 200


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_stay_without_labels_to_learn_from(spark, small_dir, lang):
    rows = [(i, text, lang, None, None) for i, text in enumerate(["clean text", "encore un texte", None, "", "12 3"] * 4)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), small_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(20) if i % 5 < 2]
