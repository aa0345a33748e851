"""Key values keep the text that the delivery gave them (deliveries made up for the test)."""

import pytest

from shadowsync.operators import feed as FD
from shadowsync.sources.tables import SCHEMAS

SOURCE = '"source":{"database_name":"db","schema_name":"public","table_name":"lines"}'
CASES = {
    '[1.50, "a"]': '{"n":1.50,"code":"a"}',
    '{"code": "1.50", "other": 7, "n": 1e2}': '{"n":1e2,"code":"1.50"}',
    '[-0, {"b": [2.10, {"c": 1E+3}], "a": null}]': '{"n":-0,"code":{"b":[2.10,{"c":1E+3}],"a":null}}',
    '{"n": 123456789012345678901234567890123456789012.0}': '{"n":123456789012345678901234567890123456789012.0}',
    '{"n": 1, "n": 2.0}': '{"n":2.0}',
    '[5, "é"]': '{"n":5,"code":"é"}',
    '{"other": 1.0}': '{}',
    '[1.5]': None,
}


@pytest.mark.parametrize("together", [False, True])
def test_values_stay_as_written(spark, together):
    events = [f'{{"op":"d","key":{key},{SOURCE}}}' for key in CASES]
    batches = [events] if together else [[e] for e in events]
    bodies = [(i, "m", None, f'{{"payload":[{",".join(b)}],"length":{len(b)}}}') for i, b in enumerate(batches)]
    catalog = [("target", "db", "public", "lines", 1, "code", "text", "base", True, None, 2, None),
               ("target", "db", "public", "lines", 2, "n", "numeric", "base", True, None, 1, None)]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    decoded = FD.decode(spark.createDataFrame(bodies, "request_seq long, mapping_id string, received_at timestamp, body string"),
                        spark.createDataFrame([("m", "db", "public", "lines", "db", "public", "lines", 1)], SCHEMAS["mapping_tables"]),
                        spark.createDataFrame(catalog, SCHEMAS["catalog_columns"]))
    found = [(r.key_json, r.error) for r in FD.normalize_keys(decoded).orderBy("request_seq", "pos").collect()]
    assert found == [(text, None if text else "key_length") for text in CASES.values()]
