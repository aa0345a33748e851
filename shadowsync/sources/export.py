"""Dumping a table as one JSON object per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_json_rows(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """``key`` and ``json``: every listed column in order, SQL NULL written as
    null, instants as ISO-8601 text with a zone offset."""
    return df.select(F.col(key), F.to_json(F.struct(*columns), JSON_OPTIONS).alias("json"))


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write the ``json`` column as text, one object per line."""
    rows.select("json").write.mode("errorifexists").text(path)
