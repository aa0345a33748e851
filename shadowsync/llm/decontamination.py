"""Benchmark passages in training texts: find them, and cut them or drop the documents.

The benchmark's windows of consecutive words are hashed and broadcast. One scan over the documents
hashes every window of theirs and looks it up; a hit counts only if its words are the same. Texts
never leave their task: only hits are shuffled. A benchmark too large for one broadcast is looked
up in several scans.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shadowsync.session import broadcast_if_small, write_through

#: What parts words, as it stands in a class of characters. Words have letters, digits and all that isn't ASCII.
BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

#: Capitals but A-Z.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, others as they are. lower() is several times faster than translate(), where it does the same."""
    same = (F.octet_length(text) == F.length(text)) | ~text.rlike(OTHER_CAPITALS)
    return F.when(same, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def split_words(text: Column) -> Column:
    """The words of a text. If it starts or ends with a break, an empty word stands there."""
    return F.split(lower_ascii(F.coalesce(text, F.lit(""))), f"[{BREAKS}]+")


def row_key(docs: DataFrame) -> Column:
    """Tells texts apart, also where rows share a doc_id or have none."""
    return F.md5(F.concat_ws(":", F.coalesce(docs.doc_id.cast("string"), F.lit("")), docs.text).cast("binary"))


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Every distinct window: phrase (its words), hash, items that have it, and item_set, a digest of these items."""
    words = F.filter(split_words(F.col("text")), lambda word: word != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).filter("size(words) > 0")
    size = F.least(F.size("words"), F.lit(length))
    starts = items.select("item", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start"))
    phrases = starts.groupBy(F.expr("slice(words, start, size)").alias("phrase")).agg(F.array_sort(F.collect_set("item")).alias("items"))
    return phrases.select(F.xxhash64("phrase").alias("hash"), "phrase", "items", F.md5(F.concat_ws(",", "items").cast("binary")).alias("item_set"))


def scan(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for each document, with n_words and no start, and one for each hit: words start to end are a window of item_set.

    Places of a text are numbered through all lengths; place -1 stands for the document.
    """
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key(docs).alias("key"), split_words(docs.text).alias("words"))
    places = words.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") * len(lengths) - 1)).alias("place"))
    at = F.expr(f"place div {len(lengths)}").cast("int")
    hashes = [F.xxhash64(*(F.get("words", at + i) for i in range(length))) for length in lengths]
    chosen = reduce(lambda rest, i: rest.when(F.col("place") % len(lengths) == i, hashes[i]), range(len(lengths)), F.when(F.col("place") < 0, None))
    same = (F.col("place_hash") == F.col("hash")) & (F.slice("words", at + 1, F.size("phrase")) == F.col("phrase"))
    found = places.withColumn("place_hash", chosen).join(F.broadcast(windows.drop("items")), same, "left")
    empty = lambda i: (F.element_at("words", i) == "").cast("int")
    n_words = F.size("words") - F.greatest(empty(1), empty(-1)) - F.when(F.size("words") > 1, F.least(empty(1), empty(-1))).otherwise(0)
    start = F.when(F.col("place") >= 0, at - empty(1))
    return found.filter("place < 0 OR phrase IS NOT NULL").select(
        "doc_id", "key", n_words.cast("long").alias("n_words"), start.alias("start"), (start + F.size("phrase")).alias("end"), "item_set"
    )


def merge_hits(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """For each key with hits: spans, the words that they cover as sorted ranges that don't touch, and items."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = hits.distinct().withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    spans = opened.withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("item_set").alias("item_sets"))
    spans = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("item_sets"))).alias("item_sets"))
    items = windows.groupBy("item_set").agg(F.first("items").alias("items"))
    listed = spans.select("key", "spans", F.explode("item_sets").alias("item_set")).join(broadcast_if_small(items, 100_000), "item_set")
    return listed.groupBy("key").agg(F.first("spans").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, windows_at_once: int = 1_000_000) -> DataFrame:
    """The words of every document that are part of a benchmark window.

    docs: doc_id and text; benchmark: item_id and text. Other columns are ignored. Words are runs
    of letters, digits and characters beyond ASCII, with A-Z in lower case. A window is `length`
    consecutive words of an item, or all words of a shorter one. Null and empty texts have no words.
    Rows that are repeated are returned as often. An item without item_id is searched but not named.
    windows_at_once bounds what is broadcast; a larger benchmark takes more scans over docs.

    Returns doc_id, key (see row_key), n_words, spans (ranges of words, the first is 0, end excluded;
    null if there is none) and items (the item_ids as sorted strings, or null).
    """
    windows = write_through(benchmark_windows(benchmark, length), "benchmark-windows")
    lengths = sorted(row.n for row in windows.select(F.size("phrase").alias("n")).distinct().collect()) or [length]
    scans = max(ceil(windows.count() / windows_at_once), 1)
    parts = [scan(docs, windows.filter(F.pmod("hash", F.lit(scans)) == i), lengths) for i in range(scans)]
    rows = reduce(DataFrame.unionAll, [parts[0], *(part.filter("start IS NOT NULL") for part in parts[1:])])
    rows = write_through(rows, "benchmark-hits")
    found = write_through(merge_hits(rows.filter("start IS NOT NULL").select("key", "start", "end", "item_set"), windows), "benchmark-spans")
    return rows.filter("start IS NULL").select("doc_id", "key", "n_words").join(broadcast_if_small(found, 100_000), "key", "left")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, **settings: int) -> DataFrame:
    """docs without its benchmark passages, or with whole_documents without the documents that have one.

    Cutting a word also cuts the break after it; all other text stays as it is. Other columns are kept.
    See find_benchmark_passages() for the input and settings.
    """
    found = find_benchmark_passages(docs, benchmark, **settings).filter("spans IS NOT NULL").select("key", "spans").dropDuplicates(["key"])
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"))
    found = broadcast_if_small(write_through(found, "spans-to-cut"), 100_000)
    if whole_documents:
        return rows.join(found, "key", "left_anti").select("row.*")
    text, spans = F.col("row.text"), F.col("spans")
    words = F.regexp_extract_all(text, F.lit(f"[^{BREAKS}]+[{BREAKS}]*"), F.lit(0))
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    between = lambda w: F.transform(starts, lambda at, i: F.slice(w, at + 1, F.get(F.concat(F.col("spans.start"), F.array(F.size(w))), i) - at))
    left = F.transform(F.array(words), between)[0]
    cut = F.concat(F.regexp_extract(text, f"^[{BREAKS}]*", 0), F.array_join(F.flatten(left), ""))
    return rows.join(found, "key", "left").select(F.col("row").withField("text", F.when(spans.isNull(), text).otherwise(cut)).alias("row")).select("row.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document belong to benchmark passages, and of how many items."""
    found = find_benchmark_passages(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]), F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )
