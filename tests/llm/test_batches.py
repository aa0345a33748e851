import pyarrow as pa

from shadowsync.session import map_batches


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    texts = spark.range(60, numPartitions=1).selectExpr("id", "repeat('word ', 50000) AS text")
    seen = map_batches(texts, sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in seen) == 60
    assert max(r.bytes for r in seen) < 3_000_000
