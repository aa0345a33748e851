"""SQL text builders for JSON (VARIANT) handling, trimming and value typing.

The builders take the SQL text of an input expression and return SQL text, so
they compose inside higher-order lambdas (``transform``/``filter``) where
Python ``Column`` objects cannot reach.
"""

from __future__ import annotations

# Java-regex whitespace, Unicode aware, at either end of a string.
_TRIM_RE = r"'(?U)^\\s+|\\s+$'"

# Printable ASCII without quotes and backslashes: the same text inside a JSON string.
_PLAIN_RE = r"'^[ !#-\\[\\]-~]*\\z'"


def trim(x: str) -> str:
    """Trim Unicode white space from both ends."""
    return f"regexp_replace({x}, {_TRIM_RE}, '')"


def trim_text(x: str) -> str:
    """As :func:`trim`, for text that is cheap to read again: most text has no white space at its ends,
    which two characters tell."""
    return f"(CASE WHEN ascii({x}) BETWEEN 33 AND 126 AND ascii(substring({x}, -1, 1)) BETWEEN 33 AND 126 THEN {x} ELSE {trim(x)} END)"


def vkind(v: str) -> str:
    """Top-level JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT,
    DECIMAL, DOUBLE, BOOLEAN or VOID (JSON null); SQL NULL when absent."""
    return f"split_part(schema_of_variant({v}), '<', 1)"


def vkind_base(v: str) -> str:
    """Like :func:`vkind` but DECIMAL(p,s) becomes DECIMAL."""
    return f"split_part(split_part(schema_of_variant({v}), '<', 1), '(', 1)"


def is_json_int(v: str) -> str:
    """True when the VARIANT holds a JSON integer (no fraction, no exponent)."""
    return f"({vkind(v)} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT'))"


def vstr(v: str) -> str:
    """The string held by a VARIANT, NULL unless it is a JSON string."""
    return f"(CASE WHEN {vkind(v)} = 'STRING' THEN variant_get({v}, '$', 'string') END)"


def json_str(x: str) -> str:
    """JSON string literal (quoted and escaped) of a SQL string that is cheap to read again.

    Escaping sets up a JSON writer for every string; text that needs none is only put in quotes."""
    return f"(CASE WHEN {x} RLIKE {_PLAIN_RE} THEN concat('\"', {x}, '\"') ELSE to_json(cast({x} AS variant)) END)"


def unquote(x: str) -> str:
    """Strip one pair of surrounding double quotes; a doubled quote inside
    becomes one.  Other names are returned as they are."""
    return (f"(CASE WHEN length({x}) >= 2 AND startswith({x}, '\"') AND endswith({x}, '\"') "
            f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)")


def iso_utc(ts: str) -> str:
    """ISO-8601 text of an instant in UTC with six fraction digits and 'Z',
    independent of the session time zone."""
    return (f"date_format(convert_timezone(current_timezone(), 'UTC', cast({ts} AS timestamp_ntz)), "
            f"\"yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'\")")


def pg_json_text(v: str, depth: int = 3, _level: int = 0) -> str:
    """Text of a JSON VARIANT as PostgreSQL prints jsonb.

    Object members are ordered by key length in bytes, then bytewise; ', '
    separates elements and ': ' follows keys.  Nesting deeper than ``depth``
    levels is printed compactly.
    """
    if _level >= depth:
        return f"to_json({v})"
    e = f"e{_level}"
    x = f"x{_level}"
    a = f"a{_level}"
    b = f"b{_level}"
    inner_e = pg_json_text(f"{e}.value", depth, _level + 1)
    inner_x = pg_json_text(x, depth, _level + 1)
    cmp = (f"({a}, {b}) -> CASE WHEN octet_length({a}.key) <> octet_length({b}.key) "
           f"THEN octet_length({a}.key) - octet_length({b}.key) "
           f"WHEN {a}.key < {b}.key THEN -1 WHEN {a}.key > {b}.key THEN 1 ELSE 0 END")
    obj = (f"concat('{{', array_join(transform(array_sort(map_entries("
           f"variant_get({v}, '$', 'map<string,variant>')), {cmp}), "
           f"{e} -> concat({json_str(f'{e}.key')}, ': ', {inner_e})), ', '), '}}')")
    arr = (f"concat('[', array_join(transform(variant_get({v}, '$', 'array<variant>'), "
           f"{x} -> {inner_x}), ', '), ']')")
    k = vkind(v)
    return f"(CASE WHEN {k} = 'OBJECT' THEN {obj} WHEN {k} = 'ARRAY' THEN {arr} ELSE to_json({v}) END)"


def canonical_json_text(s: str) -> str:
    """Canonical text of JSON held in a string column: members sorted by key,
    no white space, non-ASCII kept.  JSON null stays 'null', SQL NULL stays
    NULL."""
    return f"to_json(try_parse_json({s}))"


# Integer ranges of the PostgreSQL integer types.
INT_RANGES = {
    "int2": (-32768, 32767),
    "int4": (-2147483648, 2147483647),
    "int8": (-9223372036854775808, 9223372036854775807),
    "oid": (0, 4294967295),
}

_TEXT_TYPES = ("text", "varchar", "char", "bpchar", "name", "character varying", "character")


def family(sql_type: str | None, type_kind: str | None) -> str:
    """Coarse family of a PostgreSQL type used by typing and comparison."""
    t = (sql_type or "").lower()
    if (type_kind or "").lower() == "enum":
        return "enum"
    if t in INT_RANGES:
        return "int"
    if t in ("float4", "float8", "real", "double precision"):
        return "float"
    if t in ("numeric", "decimal"):
        return "numeric"
    if t in ("bool", "boolean"):
        return "bool"
    if t in _TEXT_TYPES:
        return "text"
    if t in ("json", "jsonb"):
        return "json"
    if t in ("timestamp", "timestamptz"):
        return "timestamp"
    if t == "date":
        return "date"
    if t == "uuid":
        return "uuid"
    return "other"


def family_sql(sql_type: str, type_kind: str) -> str:
    """SQL version of :func:`family` for catalog columns."""
    ints = ", ".join(f"'{t}'" for t in INT_RANGES)
    texts = ", ".join(f"'{t}'" for t in _TEXT_TYPES)
    t = f"lower({sql_type})"
    return (f"(CASE WHEN lower({type_kind}) = 'enum' THEN 'enum' "
            f"WHEN {t} IN ({ints}) THEN 'int' "
            f"WHEN {t} IN ('float4', 'float8', 'real', 'double precision') THEN 'float' "
            f"WHEN {t} IN ('numeric', 'decimal') THEN 'numeric' "
            f"WHEN {t} IN ('bool', 'boolean') THEN 'bool' "
            f"WHEN {t} IN ({texts}) THEN 'text' "
            f"WHEN {t} IN ('json', 'jsonb') THEN 'json' "
            f"WHEN {t} IN ('timestamp', 'timestamptz') THEN 'timestamp' "
            f"WHEN {t} = 'date' THEN 'date' "
            f"WHEN {t} = 'uuid' THEN 'uuid' ELSE 'other' END)")


def int_lo_sql(sql_type: str) -> str:
    cases = " ".join(f"WHEN '{t}' THEN {lo}L" for t, (lo, _) in INT_RANGES.items())
    return f"(CASE lower({sql_type}) {cases} END)"


def int_hi_sql(sql_type: str) -> str:
    cases = " ".join(f"WHEN '{t}' THEN {hi}L" for t, (_, hi) in INT_RANGES.items())
    return f"(CASE lower({sql_type}) {cases} END)"


_INT_TEXT_RE = r"'^\\s*[+-]?[0-9]+\\s*$'"
_ISO_TS_RE = (r"'^\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?"
              r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\\s*$'")
_NUM_TEXT_RE = r"'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"


def typed_value(v: str, c: str, json_null_is_null: bool = True) -> str:
    """Type one JSON value for a destination column.

    ``v`` is a VARIANT (SQL NULL when the field is absent); ``c`` a struct with
    ``fam`` (see :func:`family`), ``lo``/``hi`` integer bounds.  Returns SQL
    for ``struct<sv string, ok boolean>``: ``sv`` is the typed value as text
    (digits, plain text, canonical JSON text, ISO-8601 UTC instant) and ``ok``
    false when the value cannot be typed.
    """
    # Each step binds what the next one reads several times: a ``transform`` over one
    # element acts as a let-binding inside a lambda.  Kind and text of a JSON column are not needed.
    # Reading a scalar out of a VARIANT is the dearest step, so its text is read once and serves integers too.
    absent = "{x} IS NULL OR is_variant_null({x})" if json_null_is_null else f"{{x}} IS NULL OR ({c}.fam <> 'json' AND is_variant_null({{x}}))"
    bind = (f"named_struct('v', p, 'k', CASE WHEN {c}.fam <> 'json' THEN schema_of_variant(p) END, "
            f"'s', CASE WHEN {c}.fam <> 'json' THEN try_variant_get(p, '$', 'string') END)")
    k, s, x = "q.k", "q.s", "q.v"
    ts = trim_text(s)
    num_kind = f"split_part({k}, '(', 1) IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'DECIMAL', 'DOUBLE', 'FLOAT')"
    in_range = lambda n: f"{n} >= {c}.lo AND {n} <= {c}.hi"
    n_txt = f"try_cast({ts} AS bigint)"
    int_txt = (f"(CASE WHEN {k} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN CASE WHEN {in_range(f'try_cast({s} AS bigint)')} THEN {s} END "
               f"WHEN {k} = 'STRING' AND {s} RLIKE {_INT_TEXT_RE} THEN CASE WHEN {in_range(n_txt)} THEN cast({n_txt} AS string) END END)")
    float_txt = (f"(CASE WHEN {num_kind} THEN cast(try_variant_get({x}, '$', 'double') AS string) "
                 f"WHEN {k} = 'STRING' AND {s} RLIKE {_NUM_TEXT_RE} "
                 f"THEN cast(try_cast({ts} AS double) AS string) END)")
    num_txt = (f"(CASE WHEN {num_kind} THEN to_json({x}) "
               f"WHEN {k} = 'STRING' AND {s} RLIKE {_NUM_TEXT_RE} THEN {ts} END)")
    bool_txt = f"(CASE WHEN {k} = 'BOOLEAN' THEN to_json({x}) END)"
    text_txt = f"(CASE WHEN {k} = 'STRING' THEN {s} ELSE {pg_json_text(x)} END)"
    str_only = f"(CASE WHEN {k} = 'STRING' THEN {s} END)"
    ts_txt = (f"(CASE WHEN {k} = 'STRING' AND {s} RLIKE {_ISO_TS_RE} "
              f"THEN {iso_utc(f'try_cast({ts} AS timestamp)')} END)")
    date_txt = f"(CASE WHEN {k} = 'STRING' THEN cast(try_cast({ts} AS date) AS string) END)"
    other_txt = f"(CASE WHEN {k} = 'STRING' THEN {s} ELSE to_json({x}) END)"
    typed = (f"(CASE {c}.fam WHEN 'text' THEN {text_txt} WHEN 'int' THEN {int_txt} "
             f"WHEN 'timestamp' THEN {ts_txt} WHEN 'enum' THEN {str_only} WHEN 'json' THEN to_json({x}) "
             f"WHEN 'float' THEN {float_txt} WHEN 'numeric' THEN {num_txt} WHEN 'bool' THEN {bool_txt} "
             f"WHEN 'uuid' THEN {str_only} WHEN 'date' THEN {date_txt} ELSE {other_txt} END)")
    read = f"named_struct('v', {x}, 't', CASE WHEN {absent.format(x=x)} THEN NULL ELSE {typed} END)"
    return (f"transform(transform(transform(array({v}), p -> {bind}), q -> {read}), "
            f"r -> named_struct('sv', r.t, 'ok', r.t IS NOT NULL OR {absent.format(x='r.v')}))[0]")


def json_fragment(sv: str, fam: str) -> str:
    """JSON text of a typed value for a row image: numbers bare, everything
    else (text, instants, canonical JSON text) as a JSON string."""
    return (f"(CASE WHEN {sv} IS NULL THEN 'null' "
            f"WHEN {fam} IN ('int', 'float', 'numeric', 'bool') THEN {sv} "
            f"ELSE {json_str(sv)} END)")
