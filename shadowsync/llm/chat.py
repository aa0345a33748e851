"""Training text from conversations, once from the perspective of every participant.

For each participant the dialogue is rendered with that speaker as the assistant and all others
as named users. The mask marks what the assistant says: what a model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shadowsync.session import broadcast_if_small, write_through

START, END = "<|im_start|>", "<|im_end|>"


def message_head(role: Column, speaker: Column, narrators: list[str]) -> Column:
    named = F.concat(F.lit("user name="), role)
    return F.concat(F.lit(START), F.when(role == speaker, "assistant").when(role.isin(narrators), role).otherwise(named), F.lit("\n"))


def cut_crowded(said: DataFrame, at_most: int) -> DataFrame:
    """conv_id, part, piece, message and copies of it, with no more than `at_most` messages in a piece.

    Equal messages are counted, not moved. The rest is sorted by range, so a message's position
    is the number of those before it in its range and in the ranges before.
    """
    order = ["conv_id", "part", "message"]
    counted = said.groupBy(*order).agg(F.count(F.lit(1)).alias("copies"))
    ranged = counted.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranged = write_through(ranged, "crowded-parts")
    totals = ranged.groupBy("conv_id", "part", "range").agg(F.sum("copies").alias("total"))
    before = F.sum("total").over(Window.partitionBy("conv_id", "part").orderBy("range")) - F.col("total")
    starts = write_through(totals.select(F.struct("conv_id", "part", "range").alias("within"), before.alias("before")), "range-starts")
    inside = F.sum("copies").over(Window.partitionBy("range", "conv_id", "part").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)) - F.col("copies")
    placed = ranged.withColumns({"inside": inside, "within": F.struct("conv_id", "part", "range")}).join(broadcast_if_small(starts), "within")
    placed = placed.withColumn("first", F.col("before") + F.col("inside")).withColumn("end", F.col("first") + F.col("copies"))
    pieces = placed.select(*order, "first", "end", F.explode(F.sequence(F.floor(F.col("first") / at_most), F.floor((F.col("end") - 1) / at_most))).alias("piece"))
    copies = F.least("end", (F.col("piece") + 1) * at_most) - F.greatest("first", F.col("piece") * at_most)
    return pieces.select("conv_id", "part", "piece", "message", copies.cast("int").alias("copies"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 64, narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row for each participant and piece of a conversation.

    turns: conv_id, turn, role (who speaks) and text; other columns are ignored. Narrators, such
    as the system prompt, are no participants and keep their role. A conversation is cut into
    parts by turn number, and a part with more than `turns_per_part` messages, as repeated rows or
    null turns make them, into pieces of so many. So none has to fit into memory whole. Later pieces begin
    with the first message of each narrator, so that none lacks the system prompt. Turns with
    one number stand in the order of role and text, repeated rows included. A null role is the speaker `unknown`,
    a null text is empty, a null turn comes first; rows without conv_id are one conversation.
    Message marks within a text are broken up by a space.

    Returns conv_id, speaker, part, piece, text and mask: the parts of text to learn, as
    (start, length) in characters, each with its closing mark.
    """
    clean = lambda c, empty: F.regexp_replace(F.coalesce(c, F.lit(empty)), r"<\|im_", "< |im_")
    turn = F.coalesce("turn", F.lit(0)).cast("long")
    said = turns.select("conv_id", F.floor(turn / turns_per_part).alias("part"), F.struct(turn.alias("turn"), clean("role", "unknown").alias("role"), clean("text", "").alias("text")).alias("message"))
    speakers = said.select("conv_id", F.col("message.role").alias("speaker")).filter(~F.col("speaker").isin(*narrators)).distinct()
    place = F.struct("conv_id", "part").alias("place")
    crowded = write_through(said.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > turns_per_part).select(place), "crowded")
    pieces = said.select("conv_id", "part", F.lit(0).cast("long").alias("piece"), "message", F.lit(1).alias("copies"))
    if not crowded.isEmpty():
        crowded = broadcast_if_small(crowded)
        apart = said.withColumn("place", place).join(crowded, "place", "left_semi").drop("place")
        pieces = pieces.withColumn("place", place).join(crowded, "place", "left_anti").drop("place").unionAll(cut_crowded(apart, turns_per_part))
    repeated = F.flatten(F.collect_list(F.array_repeat("message", F.col("copies"))))
    parts = pieces.groupBy("conv_id", "part", "piece").agg(F.array_sort(repeated).alias("messages"))
    cut = said.filter(F.col("part") > 0).select("conv_id").union(crowded.select("place.conv_id")).distinct().withColumnRenamed("conv_id", "of")
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    first = said.filter(F.col("message.role").isin(*narrators)).join(cut, same, "left_semi").groupBy("conv_id", "message.role").agg(F.min("message").alias("message"))
    openings = write_through(first.groupBy(F.col("conv_id").alias("of")).agg(F.array_sort(F.collect_list("message")).alias("openings")), "openings")
    if not openings.isEmpty():
        earlier = F.filter("openings", lambda m: m < F.col("messages")[0])
        parts = parts.join(openings, same, "left").withColumn("messages", F.concat(F.coalesce(earlier, F.slice("messages", 1, 0)), "messages")).drop("of", "openings")
    seen = parts.join(speakers.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    head = lambda m: message_head(m["role"], F.col("speaker"), list(narrators))
    whole = F.concat_ws("", F.transform("messages", lambda m: F.concat(head(m), m["text"], F.lit(END + "\n"))))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(head(m))
        length = (F.length(m["text"]) + len(END)).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + 1).alias("at"), F.when(m["role"] == F.col("speaker"), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return seen.select("conv_id", "speaker", "part", "piece", whole.alias("text"), F.aggregate("messages", nothing, step, lambda done: done["spans"]).alias("mask"))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations from the perspective of each participant."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
