"""Events are taken out of a delivery once (deliveries made up for the test)."""

from shadowsync.operators import feed as FD

SOURCE = '"source":{"database_name":"db","schema_name":"public","table_name":"lines"}'
BODIES = {
    '{"payload": [{"key": [1], "after": {"n": 1}, "before": {"n": 0}, %s}], "length": 1}' % SOURCE: (None, "update"),
    '{"payload": [{"key": [1], "after": {"n": 1}, "before": null, %s}], "length": 1}' % SOURCE: (None, "create_or_update"),
    '{"payload": [{"key": [1], "after": {"n": 1}, "before": 3, %s}], "length": 1}' % SOURCE: (None, "unknown"),
    '{"payload": null, "length": 1}': ("payload_not_array", None),
    '{"payload": {"a": 1}, "length": 1}': ("payload_not_array", None),
    '{"length": 1}': ("no_payload", None),
    '[{"payload": []}]': ("not_object", None),
}


def test_kinds_and_reasons(spark):
    landed = spark.createDataFrame([(i, "m", None, body) for i, body in enumerate(BODIES)], "request_seq long, mapping_id string, received_at timestamp, body string")
    found = FD.decode(landed).selectExpr("reason", "evs[0].ev_kind AS kind").orderBy("request_seq").collect()
    assert [tuple(row) for row in found] == list(BODIES.values())


def test_image_before_a_change_is_read_for_events_without_op_alone():
    assert "before" not in FD._stage_fields() and "$.before" in FD._stage_decide()
