"""Prepares the table `documents` for training: from raw texts to packed token sequences.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/sequences")

Every stage reads what the one before has written, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsync.llm.exact_dedup import find_exact_duplicates
from shadowsync.llm.language_id import identify_languages, is_held_out, train, training_texts
from shadowsync.llm.near_dedup import find_near_duplicates
from shadowsync.llm.packing import pack_documents, read_vocabulary
from shadowsync.llm.passages import remove_repeated_passages
from shadowsync.session import broadcast_if_small, write_through


#: Texts whose likeliest language has a lower score are in none that the table's labels teach. Of four languages, each has 0.25 by chance.
LEAST_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in no known language: null, without a letter, or unlike all labelled ones. Without labels to learn from, texts with letters stay."""
    network = train(*training_texts(docs.filter(~is_held_out())))
    known = F.col("lang_pred").isNull() | ((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE))
    return identify_languages(docs, network).filter(known).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each distinct text, and one row of each document.

    Only the keys of repeated texts go to the documents; texts stay where they are unless a row is repeated whole."""
    key = lambda digest: F.concat_ws(" ", F.col("doc_id").cast("string"), digest).alias("key")
    repeated = find_exact_duplicates(docs).filter("group_size > 1").groupBy(key(F.col("text_sha256")))
    repeated = write_through(repeated.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).filter("NOT kept OR rows > 1"), "repeated-texts")
    rows = docs.select(F.struct("*").alias("row"), key(F.sha2(F.coalesce("text", F.lit("")), 256)))
    single = rows.join(broadcast_if_small(repeated.select("key")), "key", "left_anti")
    several = rows.join(broadcast_if_small(repeated.filter("kept").select("key")), "key", "left_semi").dropDuplicates(["key"])
    return single.unionAll(several).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that overlaps by 80% in shingles of five words."""
    dropped = find_near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id")
    return docs.join(broadcast_if_small(write_through(dropped, "near-copies")), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of 50 or more words out of all but the first document that has them."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 4096 ids, as files of the training job hold them."""
    return pack_documents(docs, read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
