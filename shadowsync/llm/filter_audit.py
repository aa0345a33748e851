"""What each filter of a chain removes, in every order, and its fair share of the removals.

Rows are counted once, by the set of filters that they fail. From these counts follows what every
coalition of filters removes together. The difference between two coalitions that a filter parts
is what this filter removes after the others, so no order is ever run.

A filter's share (its Shapley value) is the solution of a least squares problem: numbers that add
up to the removals of all filters and, weighted by the Shapley kernel, come closest to the
removals of every coalition. It is solved in fractions, so the shares are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsync.session import write_through

FILTERS = "ABCDE"

RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails, as bits: too short, repetitive, loud, or with symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.transform(
        F.array(words),
        lambda w: (F.size(w) < 200).cast("int")
        + 2 * (100 * F.size(F.array_distinct(w)) < 50 * F.size(w)).cast("int")
        + 4 * (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)).cast("int")
        + 8 * text.rlike("[#$%&*|]").cast("int"),
    )[0]


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of a square system of equations, each row ending in its right side."""
    rows = [list(row) for row in rows]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j, row in enumerate(rows):
            if j != i and row[i]:
                rows[j] = [x - row[i] * y for x, y in zip(row, rows[i], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int], n: int) -> list[Fraction]:
    """Each filter's share of removed[-1], where removed[c] is what the coalition with bits c removes."""
    matrix = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, 2**n - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                matrix[i][j] += weight
            matrix[i][-1] += weight * removed[coalition]
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    matrix[n][-1] = Fraction(removed[-1])
    return solve(matrix)[:n]


def steps(part: str, counts: pd.DataFrame, filters: str) -> Iterator[tuple]:
    """A row for each order and step. counts: failed, documents, good and toxic, a row for each failed set."""
    n, everything = len(filters), 2 ** len(filters) - 1
    removed, good, toxic = (
        [int(counts.loc[(counts.failed & c) != 0, column].sum()) for c in range(everything + 1)] for column in ("documents", "good", "toxic")
    )
    total = int(counts.documents.sum())
    shares = [int(share * factorial(n)) for share in shapley_values(removed, n)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield (
                part, "".join(filters[j] for j in order), step, total - removed[after], here, removed[1 << i] - here,
                removed[everything] - removed[everything ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i],
            )
            before = after


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """The effect of every filter at every step of every order, for each part of the rows.

    counts: part, failed (bit i is set if filters[i] rejects), documents, good and toxic, as many
    rows as there are sets of failed filters. A part comes to one task, with 2^n rows at most.
    """

    def work(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(steps(key[0], group, filters), columns=[field.split()[0] for field in RESULT.split(", ")])

    return counts.groupBy("part").applyInPandas(work, RESULT)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (their lang) and failed filters, with how many of them are labelled good and toxic.

    Filter E rejects a text that a row with a smaller doc_id has. Copies fail the other filters
    alike, so only the first row of each text needs to be told apart from the rest.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed")
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max((F.col(label) == 1).cast("int")).alias(name) for label, name in (("quality", "good"), ("toxic", "toxic")))
    )
    judged = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    judged = write_through(judged, "judged-texts")
    kind = ["part", "failed", "good", "toxic"]
    rows = judged.groupBy(*kind).agg(F.count(F.lit(1)).alias("rows"))
    firsts = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).groupBy(*(F.col(f"first.{c}").alias(c) for c in kind)).agg(F.count(F.lit(1)).alias("firsts"))
    both = rows.withColumn("firsts", F.lit(0)).unionByName(firsts.withColumn("rows", F.lit(0))).groupBy(*kind).agg(F.sum("rows").alias("rows"), F.sum("firsts").alias("firsts"))
    copies = F.array(
        F.struct(F.col("failed"), F.col("firsts").alias("documents")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - F.col("firsts")).alias("documents")),
    )
    split = both.select("part", "good", "toxic", F.inline(copies))
    return split.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), *(F.sum(F.col("documents") * F.col(label)).alias(label) for label in ("good", "toxic"))
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters on texts remove from each language, in all 120 orders.

    docs: doc_id, text and lang; labels: doc_id, quality and toxic. Other columns are ignored. A
    null text counts as empty, a null lang as the empty one. A filter rejects a text that
    A has fewer than 200 words; B has fewer distinct words than half of its words;
    C has more than 3 capitals A-Z in 100 characters; D has one of #$%&*|;
    E is the text of a row with a smaller doc_id, anywhere in docs. Of rows equal in doc_id and
    text, one counts as the first; a null doc_id is less than any other.
    If labels has several rows for a document, it is good (toxic) if one of them says so.

    Returns for each part, filter_order and step the rows kept after it and removed by it, and
    of the rows removed how many were labelled good and toxic; the rows that fail the filter but
    were removed before (redundant) and those that fail it alone (unique_fails); and shapley, its
    removals summed over all orders. An empty table has no parts.
    """
    return audit_filters(failure_counts(docs, labels), FILTERS)


def text_filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of five text filters over all documents."""
    return audit_text_filters(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")))
