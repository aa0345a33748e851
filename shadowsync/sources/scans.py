"""Reading one side of a comparison: key-ordered pages, key lookups and the
projection of the columns a pair can compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_table(df: DataFrame, plan) -> DataFrame:
    """Key columns first, then only the pair's compared columns (source order);
    the projection reaches the Parquet scan as its read schema."""
    return df.select(*plan.key, *[c.name for c in plan.columns])


def tuple_compare(cols: list[str], values: list, op: str) -> Column:
    """``(c1, c2, ...) op (v1, v2, ...)`` in tuple order, expanded into
    AND/OR of scalar comparisons so that it pushes down to the scan."""
    strict = op in (">", "<")
    base = ">" if op in (">", ">=") else "<"
    out: Column | None = None
    for i in range(len(cols) - 1, -1, -1):
        c, v = F.col(cols[i]), F.lit(values[i])
        cmp = (c > v) if base == ">" else (c < v)
        if i == len(cols) - 1:
            last = cmp if strict else (cmp | (c == v))
            out = last
        else:
            out = cmp | ((c == v) & out)
    return out


def scan_key_range(df: DataFrame, key: list[str], start: list | None = None, end: list | None = None,
                   after: list | None = None, limit: int | None = None) -> DataFrame:
    """Rows with ``start <= key < end`` in tuple order; an exclusive cursor
    ``after`` replaces ``start``.  With ``limit``, the next page in key order."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & tuple_compare(key, after, ">")
    elif start is not None:
        cond = cond & tuple_compare(key, start, ">=")
    if end is not None:
        cond = cond & tuple_compare(key, end, "<")
    out = df.filter(cond).orderBy(*key)
    return out.limit(limit) if limit is not None else out


def lookup_keys(df: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (each at most once).

    A left-semi join: the optimizer broadcasts the key set when its measured
    size is under the broadcast threshold and shuffles both sides otherwise."""
    return df.join(keys.select(*key), key, "left_semi")
