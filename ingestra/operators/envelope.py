"""Decoding, envelope parsing, destination names and field flattening.

All of this is per message and runs without a shuffle: every check that needs
several fields of one message (such as two keys that lower-case to the same
name) is a higher-order function over that message's own key array.

The central function is :func:`analyze_messages`, which adds to each message:

``text``
    the payload decoded as UTF-8 (NULL when absent or not valid UTF-8);
``raw``
    the body as stored in a dead letter: the text, or base64 of bytes that are
    not UTF-8;
``table_name``
    the valid destination, lower-cased;
``fields``
    one struct per key of ``data`` (except ``table_name``) with its name
    checks, JSON kind, inferred type and mode, and timestamp checks;
``cells``
    the fields an event stores: present values plus the injected
    ``table_name``;
``reason`` / ``location``
    the first failed check up to ``unsupported_type`` and the field at fault.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestra.functions import json as J
from ingestra.functions.names import NAME_PATTERN, TABLE_KEY, BATCH_COLUMN
from ingestra.functions.rows import message_rows, once_per_message, when_named

# Java regex: \z anchors at the very end, where $ would also accept a final newline.
NAME_REGEX_SQL = NAME_PATTERN.replace("$", "\\\\z")

# Order in which checks are reported; a message gets the first that fails.
REASONS = [
    "bad_encoding",
    "malformed_json",
    "bad_envelope",
    "bad_table_name",
    "bad_field_name",
    "bad_timestamp",
    "unsupported_type",
    "type_mismatch",
    "unknown_field",
]


def decode_columns(df: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 decoded payload) and ``bad_encoding``."""
    as_text = "cast(payload AS string)"
    return (df
            .withColumn("bad_encoding", F.expr(f"payload IS NOT NULL AND NOT is_valid_utf8({as_text})"))
            .withColumn("text", F.expr(f"CASE WHEN payload IS NOT NULL AND is_valid_utf8({as_text}) THEN {as_text} END")))


def raw_column() -> F.Column:
    """The body kept with a dead letter: text, or base64 when it is not UTF-8."""
    return F.expr("CASE WHEN bad_encoding THEN base64(payload) ELSE text END")


def parse_columns(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Parse the body as exactly one standard JSON value and take ``data``.

    Adds ``root`` (variant), ``json_ok`` and ``data_raw`` (``data`` as a map of
    variants, NULL unless the root is an object whose ``data`` is an object).
    Duplicate keys, single quotes, NaN, a byte-order mark and trailing text all
    make the body malformed.
    """
    wrapped = J.wrapped_parse(text_col)
    return (df
            .withColumn("_wrapped", F.expr(wrapped))
            .withColumn("json_ok", F.expr(f"{text_col} IS NOT NULL AND {J.single_value_ok('_wrapped', text_col)}"))
            .withColumn("root", F.expr("CASE WHEN json_ok THEN try_variant_get(_wrapped, '$[0]') END"))
            .drop("_wrapped")
            .withColumn("data_raw", F.expr("try_cast(try_variant_get(root, '$.data') AS map<string,variant>)")))


def envelope_reason_sql() -> str:
    return ("CASE WHEN bad_encoding THEN 'bad_encoding'"
            " WHEN NOT json_ok THEN 'malformed_json'"
            " WHEN data_raw IS NULL THEN 'bad_envelope' END")


def name_columns(df: DataFrame) -> DataFrame:
    """Add the destination: ``tn_kind``, ``tn_text`` and the valid lower-cased ``table_name``."""
    tn = "try_variant_get(root, '$.table_name')"
    return (df
            .withColumn("tn_variant", F.expr(tn))
            .withColumn("tn_kind", F.expr(J.kind_of("tn_variant")))
            .withColumn("tn_text", F.expr("CASE WHEN tn_kind = 'string' THEN cast(tn_variant AS string) END"))
            .withColumn("table_name", F.expr(
                f"CASE WHEN data_raw IS NOT NULL AND tn_text RLIKE '{NAME_REGEX_SQL}' THEN lower(tn_text) END")))


def _sql_list(values: Sequence[str]) -> str:
    if not values:
        return "array()"
    quoted = ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)
    return f"array({quoted})"


def field_columns(df: DataFrame, exclude: Sequence[str] = (), integers: bool = False) -> DataFrame:
    """Add ``fields``: one struct per key of ``data`` other than ``table_name``.

    Struct members: ``raw_field`` (as written), ``field`` (lower-cased),
    ``kind``, ``vt`` (variant schema), ``v`` (value), ``name_problem``
    (``pattern``, ``reserved`` or ``case_collision``), ``present`` (neither null
    nor ``[]``), ``is_time`` (name as written contains ``time`` and is not in
    ``exclude``), ``ts`` (of those), ``elem_types``, ``unsupported``,
    ``type`` and ``mode``.
    """
    excluded = f" AND NOT array_contains({_sql_list(list(exclude))}, e.key)" if exclude else ""
    # Names that are all lower-case already can't collide, which one comparison shows for most messages.
    names = "array_join(map_keys(data_raw), '')"
    lkeys = (f"CASE WHEN {names} <> lower({names})"
             f" THEN transform(filter(map_keys(data_raw), k -> k <> '{TABLE_KEY}'), k -> lower(k)) END")
    # Names are compared with each other only in messages that have a collision.
    colliding = "CASE WHEN size(array_distinct(_lkeys)) < size(_lkeys) THEN _lkeys END"
    # The loop over the fields names _colliding twice: Spark would move a column named once into it and work it out for every field.
    name_problem = (f"CASE WHEN NOT x.raw_field RLIKE '{NAME_REGEX_SQL}' THEN 'pattern'"
                    f" WHEN lower(x.raw_field) = '{BATCH_COLUMN}' THEN 'reserved'"
                    f" WHEN _lkeys IS NOT NULL AND (lower(x.raw_field) = '{TABLE_KEY}' OR (_colliding IS NOT NULL"
                    " AND size(filter(_colliding, y -> y = lower(x.raw_field))) > 1)) THEN 'case_collision' END")
    base = (f"transform(filter(map_entries(data_raw), e -> e.key <> '{TABLE_KEY}'),"
            " e -> named_struct('raw_field', e.key, 'v', e.value, 'vt', schema_of_variant(e.value),"
            f" 'is_time', contains(e.key, 'time'){excluded},"
            " 'elem_types', transform(try_cast(e.value AS array<variant>), t -> schema_of_variant(t))))")
    ts = f"CASE WHEN x.is_time AND x.vt = 'STRING' THEN {J.strict_timestamp('cast(x.v AS string)')} END"
    untyped = "exists(x.elem_types, t -> t = 'VOID' OR substr(t, 1, 3) IN ('ARR', 'OBJ'))"
    ftype = (f"CASE WHEN x.is_time THEN 'TIMESTAMP' WHEN x.elem_types IS NULL THEN {J.scalar_type('x.vt', integers)}"
             f" WHEN NOT {untyped} THEN {J.scalar_type('get(x.elem_types, 0)', integers)} END")
    fields = (f"transform({base}, x -> named_struct("
              "'raw_field', x.raw_field, 'field', lower(x.raw_field),"
              f" 'kind', {J.kind_of_schema('x.vt')}, 'vt', x.vt, 'v', x.v,"
              f" 'name_problem', {name_problem},"
              " 'present', NOT (x.vt = 'VOID' OR (x.elem_types IS NOT NULL AND size(x.elem_types) = 0)),"
              f" 'is_time', x.is_time, 'ts', {ts},"
              " 'elem_types', x.elem_types,"
              f" 'unsupported', NOT x.is_time AND (x.vt LIKE 'OBJECT%' OR (x.elem_types IS NOT NULL AND {untyped})),"
              f" 'type', {ftype},"
              " 'mode', CASE WHEN x.elem_types IS NOT NULL AND NOT x.is_time THEN 'REPEATED' ELSE 'NULLABLE' END))")
    return (df
            .withColumn("_lkeys", F.expr(lkeys))
            .withColumn("_colliding", F.expr(colliding))
            .withColumn("fields", F.expr(fields))
            .drop("_lkeys", "_colliding"))


def reason_columns(df: DataFrame) -> DataFrame:
    """Add ``reason`` and ``location`` for the checks up to ``unsupported_type``."""
    bad_time = "x.is_time AND x.present AND x.ts IS NULL"

    def first(cond: str) -> str:
        return f"array_min(transform(filter(fields, x -> {cond}), x -> x.field))"

    reason = (f"coalesce({envelope_reason_sql()},"
              " CASE WHEN table_name IS NULL THEN 'bad_table_name'"
              " WHEN exists(fields, x -> x.name_problem IS NOT NULL) THEN 'bad_field_name'"
              f" WHEN exists(fields, x -> {bad_time}) THEN 'bad_timestamp'"
              " WHEN exists(fields, x -> x.unsupported) THEN 'unsupported_type' END)")
    location = (f"CASE reason WHEN 'bad_field_name' THEN {first('x.name_problem IS NOT NULL')}"
                f" WHEN 'bad_timestamp' THEN {first(bad_time)}"
                f" WHEN 'unsupported_type' THEN {first('x.unsupported')} END")
    return df.withColumn("reason", F.expr(reason)).withColumn("location", F.expr(location))


def cell_column(df: DataFrame) -> DataFrame:
    """Add ``cells``: the typed values an event stores, ``table_name`` included."""
    cells = ("CASE WHEN reason IS NULL THEN concat("
             "transform(filter(fields, x -> x.present), x -> named_struct("
             "'field', x.field, 'type', x.type, 'mode', x.mode, 'vt', x.vt, 'v', x.v)),"
             f" array(named_struct('field', '{TABLE_KEY}', 'type', 'STRING', 'mode', 'NULLABLE',"
             " 'vt', 'STRING', 'v', parse_json(concat('\"', table_name, '\"'))))) END")
    return df.withColumn("cells", F.expr(cells))


def analyze_messages(messages: DataFrame, exclude: Sequence[str] = (), integers: bool = False) -> DataFrame:
    """Run every per-message check and typing step (see the module docstring)."""
    df = decode_columns(messages)
    df = parse_columns(df)
    df = name_columns(df)
    df = field_columns(df, exclude=exclude, integers=integers)
    df = reason_columns(df)
    df = cell_column(df)
    return df.withColumn("raw", raw_column())


# ---------------------------------------------------------------------------
# Operators with their own outputs


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Payload bytes as UTF-8 text; ``reason`` is ``bad_encoding`` for invalid bytes."""
    df = decode_columns(messages)
    return df.select("message_id", "text",
                     F.when(F.col("bad_encoding"), F.lit("bad_encoding")).alias("reason"))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each message's body as a JSON envelope; list ``data``'s keys when it is valid."""
    df = parse_columns(decode_columns(messages))
    reason = F.expr(envelope_reason_sql())
    keys = F.when(reason.isNull(), F.array_sort(F.map_keys("data_raw")))
    return once_per_message(df, reason.alias("reason"), keys.alias("data_keys"))


def extract_table_names(messages: DataFrame) -> DataFrame:
    """Destination name of each valid envelope, lower-cased, or ``bad_table_name``."""
    df = name_columns(parse_columns(decode_columns(messages)))
    df = df.where(F.expr(envelope_reason_sql()).isNull())
    return once_per_message(df, "table_name",
                            F.when(F.col("table_name").isNull(), F.lit("bad_table_name")).alias("reason"))


def flatten_events(analyzed: DataFrame) -> DataFrame:
    """One row per key of ``data`` plus the injected ``table_name``, with name checks."""
    rows = F.expr(
        "concat(transform(fields, x -> named_struct('raw_field', x.raw_field, 'field', x.field,"
        " 'kind', x.kind, 'reason', CASE WHEN x.name_problem IS NOT NULL THEN 'bad_field_name' END)),"
        f" array(named_struct('raw_field', '{TABLE_KEY}', 'field', '{TABLE_KEY}', 'kind', 'string',"
        " 'reason', cast(NULL AS string))))")
    return (message_rows(analyzed, when_named(rows), "r")
            .select("message_id", "r.raw_field", "r.field", "r.kind", "r.reason"))
