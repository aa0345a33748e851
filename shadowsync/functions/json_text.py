"""JSON text in one form for each value.

Built-in functions cannot walk JSON of any depth, and they read numbers as binary ones, which
loses how they were written.  So these two work on batches of texts in Python.  Numbers are never
converted: only their digits are rearranged.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The largest power of ten written out in full; beyond it the text would grow with the exponent.
MAX_ZEROS = 400


class Number(str):
    """A number as it was written."""

    def parts(self) -> tuple[str, str, int]:
        """Sign, digits and exponent: 1.50 is ('', '150', -2)."""
        mantissa, _, exponent = self.lower().partition("e")
        whole, _, fraction = mantissa.lstrip("-").partition(".")
        return "-" * self.startswith("-"), (whole + fraction).lstrip("0"), int(exponent or 0) - len(fraction)


def written_out(sign: str, digits: str, exponent: int) -> str:
    """A number without an exponent."""
    if exponent >= 0:
        return sign + digits + "0" * exponent
    digits = digits.rjust(1 - exponent, "0")
    return f"{sign}{digits[:exponent]}.{digits[exponent:]}"


def shortest_number(number: Number) -> str:
    """The same text for equal numbers: no closing zeros in the fraction, no minus zero."""
    sign, digits, exponent = number.parts()
    shown = digits.rstrip("0")
    exponent += len(digits) - len(shown)
    if not shown:
        return "0"
    if abs(exponent) > MAX_ZEROS:
        return f"{sign}{shown}e{exponent}"
    return written_out(sign, shown, exponent)


def postgres_number(number: Number) -> str:
    """As PostgreSQL prints it: closing zeros of the fraction stay."""
    sign, digits, exponent = number.parts()
    if not digits:
        return written_out("", "0", min(exponent, 0))
    if abs(exponent) > MAX_ZEROS:
        return f"{sign}{digits}e{exponent}"
    return written_out(sign, digits, exponent)


def write(value, number, member_order, space: str) -> str:
    """JSON text of a parsed value; ``number`` writes numbers, ``member_order`` sorts member names."""
    inner = lambda v: write(v, number, member_order, space)
    if isinstance(value, Number):
        return number(value)
    if isinstance(value, dict):
        members = (f"{json.dumps(name, ensure_ascii=False)}:{space}{inner(value[name])}" for name in sorted(value, key=member_order))
        return "{" + f",{space}".join(members) + "}"
    if isinstance(value, list):
        return "[" + f",{space}".join(map(inner, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def rewritten(text: str | None, *form) -> str | None:
    """``text`` in another form; text that is not JSON, or nested too deeply to read, stays as it is."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_int=Number, parse_float=Number, parse_constant=refuse)
        return write(value, *form).encode("utf-8", "replace").decode()
    except (ValueError, RecursionError):
        return text


def canonical_json(text: str | None) -> str | None:
    """Members in order of their names, no white space, numbers in shortest form."""
    return rewritten(text, shortest_number, None, "")


def postgres_json(text: str | None) -> str | None:
    """As PostgreSQL prints ``jsonb``: short member names first, a blank after commas and colons."""
    return rewritten(text, postgres_number, lambda name: (len(name.encode("utf-8", "replace")), name), " ")


def written_keys(body: str | None, columns: str) -> list[str | None] | None:
    """The key of every event of a delivery, with the values of ``columns`` (a JSON list) as they are written."""
    if body is None:
        return None
    names = json.loads(columns)
    try:
        events = json.loads(body, parse_int=Number, parse_float=Number)["payload"]
        keys = [event.get("key") if isinstance(event, dict) else None for event in events]
        members = [dict(zip(names, key)) if isinstance(key, list) else key if isinstance(key, dict) else {} for key in keys]
        return [write({name: key[name] for name in names if name in key}, str, lambda name: 0, "") for key in members]
    except RecursionError:
        return None


@F.pandas_udf(ArrayType(StringType()))
def written_keys_column(bodies: pd.Series, columns: pd.Series) -> pd.Series:
    return pd.Series(list(map(written_keys, bodies, columns)), dtype=object)


@F.pandas_udf(StringType())
def canonical_json_column(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_json, na_action="ignore")


@F.pandas_udf(StringType())
def postgres_json_column(texts: pd.Series) -> pd.Series:
    return texts.map(postgres_json, na_action="ignore")
