"""Texts and numbers of events are read once, with the same results (values made up for the test)."""

import json

import pytest

from shadowsync.functions import sql as S

TEXTS = ["", "plain text", "a\n", "\n", 'with "quotes"', "back\\slash", "[x]", "~!#", "tab\t", "\x7f", "\u00e9", "\u2028", None]
INTEGERS = {"5": "5", "-32768": "-32768", "32768": None, "9223372036854775807": None, '" 7 "': "7", '"007"': "7", '"40000"': None,
            "1.0": None, "1.5": None, "true": None, '"x"': None, "{}": None}


def test_json_strings_equal_those_of_a_json_writer(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").selectExpr("t", f"{S.json_str('t')} AS literal", "to_json(cast(t AS variant)) AS written")
    for row in rows.collect():
        assert row.literal == row.written
        assert row.t is None or json.loads(row.literal) == row.t


@pytest.mark.parametrize("text", INTEGERS)
def test_integers_keep_their_range(spark, text):
    column = "named_struct('fam', 'int', 'lo', -32768L, 'hi', 32767L)"
    frame = spark.createDataFrame([(text,)], "j string").selectExpr("parse_json(j) AS v", f"{column} AS c")
    typed = frame.selectExpr(f"{S.typed_value('v', 'c')} AS t").first().t
    assert (typed.sv, typed.ok) == (INTEGERS[text], INTEGERS[text] is not None)


def test_scalars_are_read_out_of_a_variant_once(spark):
    integer = S.typed_value("v", "c").split("WHEN 'int' THEN", 1)[1].split("WHEN 'timestamp'", 1)[0]
    assert "variant_get" not in integer
