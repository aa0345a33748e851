"""Landed change-feed deliveries.

Deliveries are landed as rows ``(request_seq, mapping_id, received_at,
body)``; ``request_seq`` is the arrival order the landing layer assigns.  A
row landed twice is an exact copy and counts once.  The body stays raw text,
byte for byte: decoding happens in :mod:`shadowsync.operators.feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import REQUESTS_SCHEMA, accept_repeated_names, table_path


def read_changefeed(spark: SparkSession, tables_dir: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None,
                    file_glob: str = "feed_requests*.parquet") -> DataFrame:
    """Distinct landed deliveries under the fixed request schema.

    As a stream, ``tables_dir`` is the landing folder and ``file_glob`` picks
    the delivery files, or folders of part files, in it; copies are dropped with ``dropDuplicates`` on
    ``request_seq``, whose state is kept in the query checkpoint."""
    accept_repeated_names(spark)
    if streaming:
        reader = spark.readStream.schema(REQUESTS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{tables_dir.rstrip('/')}/{file_glob}").dropDuplicates(["request_seq"])
    # Copies are dropped first, so map-side combining removes them before any
    # shuffle (a request landed many times never crowds one task).  Decoding
    # then costs far more CPU than the bytes suggest, so the distinct requests
    # are spread by request_seq over the configured shuffle parallelism, which
    # adaptive execution would otherwise fold into few tasks for small feeds.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(tables_dir, "feed_requests"))
            .dropDuplicates(["request_seq"]).repartition(parts, "request_seq"))
