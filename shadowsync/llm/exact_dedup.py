"""Exact duplicates: find possible repeats with a Bloom filter and shuffle only those.

The first pass counts, for every text, the filter positions that its digest selects; the
positions met twice or more form a filter of fixed size. The second pass tests every row
against it. Rows that it clears are unique and go straight to the result; the others are
grouped by digest, which removes the filter's false alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shadowsync.session import write_through

#: Positions in one block of the filter: what bitmap_construct_agg packs into 4 KiB.
BLOCK_POSITIONS = 32768


def repeat_filter(hashed: DataFrame, blocks: int) -> DataFrame:
    """The blocks of the filter as (block, bits); at most `blocks` rows of 4 KiB."""
    met = hashed.select("block", F.explode("positions").alias("position")).groupBy("block", "position").count()
    return met.filter("count > 1").groupBy("block").agg(F.bitmap_construct_agg("position").alias("bits"))


def is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (F.floor(byte / F.pow(F.lit(2), position % 8)) % 2) == 1


def find_exact_duplicates(docs: DataFrame, filter_blocks: int = 4096) -> DataFrame:
    """For every document, which of the documents with the same text stays.

    docs: doc_id and text; other columns are ignored. Texts are compared unchanged; null
    counts as the empty text. Of equal texts the largest doc_id stays. A null doc_id is less
    than any other; of rows equal in both doc_id and text, one stays.
    filter_blocks: size of the filter in blocks of 4 KiB. It bounds what is broadcast. A filter
    too small for the corpus lets more unique rows into the shuffle; the result is the same.

    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    digests = write_through(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("text_sha256")), "text-digests")
    h = F.xxhash64("text_sha256")
    hashed = digests.withColumns({
        "block": F.pmod(h, F.lit(filter_blocks)),
        "positions": F.array_distinct(F.array(*(F.pmod(F.shiftright(h, s), F.lit(BLOCK_POSITIONS)) for s in (16, 40)))),
    })
    tested = hashed.join(F.broadcast(repeat_filter(hashed, filter_blocks)), "block", "left").withColumn(
        "repeated", F.coalesce(F.forall("positions", lambda p: is_set(F.col("bits"), p)), F.lit(False))
    )
    unique = tested.filter("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    repeated = tested.filter("repeated").select("doc_id", "text_sha256")
    groups = repeated.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    same_id = Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")
    grouped = repeated.withColumn("copy", F.row_number().over(same_id)).join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"
    )
    return unique.unionAll(grouped)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


#: What exact_duplicates returns, in DuckDB's SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
