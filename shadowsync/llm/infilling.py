"""Fill-in-the-middle: texts rearranged so that a model learns to complete a gap.

A text is a sequence of units, by default runs of letters and single other characters. One
match of the pattern (unit)* spans the whole text, and the regex library keeps every repetition
of its group. So the ends of the repetitions give the number of units and both places to cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsync.llm.words import blocks, byte_spans, text_column

RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Infilling:
    """How texts are cut and written.

    unit must match every character, and has no groups. Of 100 texts, plain_percent stay as they
    are. Of 100 others, suffix_first_percent start with the suffix (form spm), the rest with the
    prefix (psm). seed changes every draw. The marks are texts that stand before the parts.
    """

    unit: str = "[A-Za-z]+|[^A-Za-z]"
    plain_percent: int = 10
    suffix_first_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle

    def draws(self, doc_id: Column) -> Column:
        """Four numbers under 2^32 that depend on the seed and doc_id alone."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
        return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))

    def rearrange(self, text: str, draws: list[int], units: regex.Pattern) -> tuple[int, str, int | None, int | None, str]:
        """n, form, prefix_chars, middle_chars and output of one text."""
        ends = units.fullmatch(text).ends(1)
        n = len(ends)
        if not n or draws[2] % 100 >= 100 - self.plain_percent or any(mark in text for mark in self.marks):
            return n, "plain", None, None, text
        first, second = (ends[cut - 1] if cut else 0 for cut in sorted(draw % (n + 1) for draw in draws[:2]))
        prefix, middle, suffix = self.prefix + text[:first], self.middle + text[first:second], self.suffix + text[second:]
        if draws[3] % 100 < self.suffix_first_percent:
            return n, "spm", first, second - first, suffix + prefix + middle
        return n, "psm", first, second - first, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """Every document with its text rearranged for infilling.

    docs: doc_id and text; other columns are ignored. Texts are used whole. A null text counts as
    empty. Empty texts and those that contain a mark stay plain. Draws depend on doc_id, so rows
    that repeat it are cut by the same numbers; a null doc_id counts as an empty one.

    Returns doc_id, n (units), form (plain, psm or spm), prefix_chars and middle_chars (code
    points, null if plain) and output.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(f"({how.unit})*")
        for batch in batches:
            texts = text_column(batch.column("text"))
            for at, end in blocks(byte_spans(texts)[1]):
                some = zip(texts.slice(at, end - at).to_pylist(), batch.column("draws").slice(at, end - at).to_pylist(), strict=True)
                columns = zip(*(how.rearrange(text, draws, units) for text, draws in some), strict=True)
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, end - at), *arrays], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                )

    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), "text", how.draws(doc_id).alias("draws")).mapInArrow(work, RESULT)


def original_text(output: Column, form: Column, how: Infilling = Infilling()) -> Column:
    """The text that fill_in_middle() was given, from its output and form."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in how.marks))
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is cut, with digests of its output and of the text restored from it."""
    done = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
