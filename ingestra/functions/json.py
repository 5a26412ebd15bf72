"""SQL expression builders for JSON values held as Spark variants.

Bodies are parsed once with ``try_parse_json`` into a ``VARIANT``.  The helpers
here classify a variant by its JSON kind and convert it to a column type
without the loose conversions Spark's variant casts allow (``true`` as 1.0,
``"yes"`` as true), by checking the kind before every cast.

Each helper takes SQL text for its input and returns SQL text, so the same
logic works on top-level columns and inside higher-order-function lambdas.
"""

from __future__ import annotations

# A JSON number literal (RFC 8259), matched against a whole string.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\\z"
JSON_INTEGER = r"^-?(0|[1-9][0-9]*)\\z"

# Strict text forms of a time: day-first and year-first, three fraction digits.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}\\z"
YEAR_FIRST_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}\\z"
DAY_FIRST_FORMAT = "d-M-yyyy HH:mm:ss.SSS"
YEAR_FIRST_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def end_mark(text: str) -> str:
    """What follows a body when it is parsed; no producer can send a body that holds its own digest."""
    return f"md5({text})"


def wrapped_parse(text: str) -> str:
    """Parse ``text`` as the first element of an array whose second is its end mark.

    Spark ignores text after a JSON value.  Only when the body is exactly one
    value does the array end with the mark.
    """
    return f"try_parse_json(concat('[', {text}, ',\"', {end_mark(text)}, '\"]'))"


def single_value_ok(wrapped: str, text: str) -> str:
    """True when the wrapped parse saw one value followed only by white space."""
    return (f"(coalesce(try_variant_get({wrapped}, '$[1]', 'string') = {end_mark(text)}, false)"
            f" AND try_variant_get({wrapped}, '$[2]') IS NULL)")


def kind_of_schema(vt: str) -> str:
    """JSON kind from a ``schema_of_variant`` string."""
    # Most values are texts and whole numbers, so those are told first.
    return (f"CASE {vt} WHEN 'STRING' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'"
            f" ELSE CASE WHEN {vt} LIKE 'ARRAY%' THEN 'array' WHEN {vt} LIKE 'OBJECT%' THEN 'object'"
            f" WHEN {vt} IS NOT NULL THEN 'number' END END")


def kind_of(v: str) -> str:
    """JSON kind of a variant: string, number, boolean, null, array or object."""
    return kind_of_schema(f"schema_of_variant({v})")


def number_text(v: str, vt: str) -> str:
    """A JSON number as text: integers exactly, other numbers as their double."""
    return (f"CASE WHEN {vt} = 'BIGINT' OR ({vt} LIKE 'DECIMAL(%,0)' AND try_cast({v} AS bigint) IS NULL)"
            f" THEN cast({v} AS string) ELSE cast(cast({v} AS double) AS string) END")


# Everything up to a number outside of texts, and the number; each match begins where the last one ended.
_BEFORE_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*+)'''


def written_data(body: str) -> str:
    """The fields of a valid body's ``data`` by name, with every number as the text that the producer wrote.

    A parsed number has lost its exact form: 1.50 has become 1.5, and of very long ones
    only the first digits are left.  So numbers are put in quotes and parsed as texts.
    """
    quoted = f"regexp_replace({body}, r'(?s){_BEFORE_NUMBER}', '$1\"$2\"')"
    return f"try_cast(try_variant_get(try_parse_json({quoted}), '$.data') AS map<string,variant>)"


def whole_number(literal: str) -> str:
    """A number literal in plain integer form with all digits, or NULL when it isn't whole."""
    plain = f"regexp_extract({literal}, r'^(-?[0-9]+)([.]0+)?$', 1)"
    exact = f"try_cast({literal} AS decimal(38,10))"
    return (f"CASE WHEN {plain} = '-0' THEN '0' WHEN {plain} <> '' THEN {plain}"
            f" WHEN {exact} = floor({exact}) THEN cast(cast({exact} AS decimal(38,0)) AS string)"
            f" WHEN {exact} IS NULL THEN cast(try_cast({literal} AS decimal(38,0)) AS string) END")


def strict_timestamp(s: str) -> str:
    """Instant of a day-first or year-first time text read as UTC, else NULL."""
    return (f"CASE WHEN {s} RLIKE '{DAY_FIRST_SHAPE}'"
            f" THEN try_to_timestamp(concat({s}, ' UTC'), '{DAY_FIRST_FORMAT} VV')"
            f" WHEN {s} RLIKE '{YEAR_FIRST_SHAPE}'"
            f" THEN try_to_timestamp(concat({s}, ' UTC'), '{YEAR_FIRST_FORMAT} VV') END")


def time_form(s: str) -> str:
    """'day_first', 'year_first' or NULL for a time text, by the strict rules."""
    return (f"CASE WHEN {s} RLIKE '{DAY_FIRST_SHAPE}'"
            f" AND try_to_timestamp(concat({s}, ' UTC'), '{DAY_FIRST_FORMAT} VV') IS NOT NULL THEN 'day_first'"
            f" WHEN {s} RLIKE '{YEAR_FIRST_SHAPE}'"
            f" AND try_to_timestamp(concat({s}, ' UTC'), '{YEAR_FIRST_FORMAT} VV') IS NOT NULL THEN 'year_first' END")


def scalar_type(vt: str, integers: bool) -> str:
    """Warehouse type of a scalar variant from its schema string; NULL if not scalar."""
    kind = kind_of_schema(vt)
    number = "CASE WHEN {vt} = 'BIGINT' THEN 'INT64' ELSE 'FLOAT64' END".format(vt=vt) if integers else "'FLOAT64'"
    return (f"CASE {kind} WHEN 'string' THEN 'STRING' WHEN 'boolean' THEN 'BOOL'"
            f" WHEN 'number' THEN {number} END")


def to_string(v: str, vt: str) -> str:
    kind = kind_of_schema(vt)
    return (f"CASE {kind} WHEN 'string' THEN cast({v} AS string)"
            f" WHEN 'number' THEN {number_text(v, vt)}"
            f" WHEN 'boolean' THEN cast({v} AS string) END")


def to_double(v: str, vt: str) -> str:
    kind = kind_of_schema(vt)
    return (f"CASE {kind} WHEN 'number' THEN cast({v} AS double)"
            f" WHEN 'string' THEN CASE WHEN cast({v} AS string) RLIKE '{JSON_NUMBER}'"
            f" THEN try_cast(cast({v} AS string) AS double) END END")


def to_bigint(v: str, vt: str) -> str:
    kind = kind_of_schema(vt)
    s = f"cast({v} AS string)"
    d = f"try_cast({s} AS double)"
    return (f"CASE {kind} WHEN 'number' THEN CASE WHEN {vt} = 'BIGINT' THEN cast({v} AS bigint)"
            f" WHEN try_cast({v} AS double) = floor(try_cast({v} AS double)) THEN try_cast({v} AS bigint) END"
            f" WHEN 'string' THEN CASE WHEN {s} RLIKE '{JSON_INTEGER}' THEN try_cast({s} AS bigint)"
            f" WHEN {s} RLIKE '{JSON_NUMBER}' AND {d} = floor({d}) THEN try_cast({d} AS bigint) END END")


def to_boolean(v: str, vt: str) -> str:
    kind = kind_of_schema(vt)
    return (f"CASE {kind} WHEN 'boolean' THEN cast({v} AS boolean)"
            f" WHEN 'string' THEN CASE cast({v} AS string) WHEN 'true' THEN true WHEN 'false' THEN false END END")


def to_timestamp(v: str, vt: str) -> str:
    kind = kind_of_schema(vt)
    return f"CASE {kind} WHEN 'string' THEN {strict_timestamp(f'cast({v} AS string)')} END"


SCALAR_CONVERTERS = {
    "STRING": to_string,
    "FLOAT64": to_double,
    "INT64": to_bigint,
    "BOOL": to_boolean,
    "TIMESTAMP": to_timestamp,
}


def convert(v: str, vt: str, type_name: str, mode: str) -> str:
    """Convert a variant to a column of ``type_name``/``mode``; NULL when it does not fit.

    A repeated column takes an array whose every element converts; a scalar
    column takes a scalar.  Absent values (NULL) stay NULL.
    """
    conv = SCALAR_CONVERTERS[type_name]
    if mode == "REPEATED":
        arr = f"try_cast({v} AS array<variant>)"
        conv_elems = f"transform({arr}, e -> {conv('e', 'schema_of_variant(e)')})"
        return (f"CASE WHEN substr({vt}, 1, 3) = 'ARR' AND forall({conv_elems}, x -> x IS NOT NULL)"
                f" THEN {conv_elems} END")
    return f"CASE WHEN substr({vt}, 1, 3) <> 'ARR' THEN {conv(v, vt)} END"
