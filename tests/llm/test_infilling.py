import hashlib
import re

from pyspark.sql import functions as F

from shadowsync.llm.infilling import Infilling, fill_in_middle, infilled_documents, original_text


def cut(doc_id, text):
    """n, form, prefix_chars, middle_chars and output, by a loop over the units."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or h[2] % 100 >= 90 or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["", None, "a", "one two\n\tthree", "with <P> inside", "ends in <", "M>S><<", "Grüße, 世界! 👩‍💻 é", "x" * 5000, "?!" * 3000, "\x00\r\n", "a|b$1\\Q\\E"]


def test_matches_a_loop_and_restores_every_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(240)] + [(None, "no id", "x"), (5, "again", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r)[1:6] for r in found))) == sorted(str(cut(i, t or "")) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.back) for r in found) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_other_units_and_marks(spark):
    how = Infilling(unit=r"\S+\s*|\s+", plain_percent=0, suffix_first_percent=100, prefix="[pre]", suffix="[suf]", middle="[mid]")
    docs = spark.createDataFrame([(i, "one two  three [x]") for i in range(20)], "doc_id long, text string")
    found = fill_in_middle(docs, how).withColumn("back", original_text(F.col("output"), F.col("form"), how)).collect()
    assert {(r.n, r.form, r.back) for r in found} == {(4, "spm", "one two  three [x]")}
    assert all(r.output.startswith("[suf]") for r in found) and len({r.output for r in found}) > 5


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, small_dir):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect():
        *some, output = cut(doc_id, text or "")
        expected.append((doc_id, *some, sha(output), sha(text or "")))
    assert sorted(map(tuple, infilled_documents(spark, small_dir).collect())) == sorted(expected)
