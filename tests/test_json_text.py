"""One text for each JSON value, at any depth."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shadowsync.functions.json_text import canonical_json, canonical_json_column, postgres_json, postgres_json_column


@pytest.mark.parametrize("text, canonical, postgres", [
    ("1e2", "100", "100"), ("100", "100", "100"), ("1.50", "1.5", "1.50"), ("1.5", "1.5", "1.5"), ("-0", "0", "0"), ("-0.0", "0", "0.0"),
    ("1.5e-3", "0.0015", "0.0015"), ("1.50e1", "15", "15.0"), ("12345678901234567890123", "12345678901234567890123", "12345678901234567890123"),
    ("0.1", "0.1", "0.1"), ("1e-2", "0.01", "0.01"), ("1e999999999", "1e999999999", "1e999999999"), ("10e999999998", "1e999999999", "10e999999998"),
    ('{"bb": 1, "a": {"é": [1, {"x": [true, {"deep": 2.0}]}]}}', '{"a":{"é":[1,{"x":[true,{"deep":2}]}]},"bb":1}', '{"a": {"é": [1, {"x": [true, {"deep": 2.0}]}]}, "bb": 1}'),
    ('{"zz":1,"b":2,"é":3}', '{"b":2,"zz":1,"é":3}', '{"b": 2, "zz": 1, "é": 3}'),
    ('{"a":1,"a":2}', '{"a":2}', '{"a": 2}'), (" null ", "null", "null"), ('"\\u00e9\\n\\/"', '"é\\n/"', '"é\\n/"'),
    ("{cut", "{cut", "{cut"), ("NaN", "NaN", "NaN"), ("", "", ""), (None, None, None),
])
def test_forms(text, canonical, postgres):
    assert (canonical_json(text), postgres_json(text)) == (canonical, postgres)


VALUES = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(), lambda v: st.lists(v) | st.dictionaries(st.text(), v), max_leaves=20)


@given(VALUES)
def test_value_is_kept(value):
    for form in (canonical_json, postgres_json):
        text = form(json.dumps(value))
        assert json.loads(text, parse_int=float) == json.loads(json.dumps(value), parse_int=float) and form(text) == text


def test_columns(spark):
    df = spark.createDataFrame([('{"b":1e1,"a":[ ]}',), (None,), ("null",)], "j string")
    found = df.select(canonical_json_column("j"), postgres_json_column("j")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([('{"a":[],"b":10}', '{"a": [], "b": 10}'), (None, None), ("null", "null")], key=str)
