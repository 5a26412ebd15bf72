"""Per-message checks and typing on small hand-built messages, odd rows included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ingestra.operators.envelope import analyze_messages
from ingestra.operators.routing import typed_value_sql
from ingestra.plans import ingest as I
from tests import model

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def frame(spark, payloads):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), None, p if p is None or isinstance(p, bytes) else p.encode())
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id long, publish_time timestamp, ordering_key string, payload binary")


BAD = [
    (b"\xff\x61", "bad_encoding"),
    (b"\xed\xa0\x80", "bad_encoding"),          # an encoded surrogate
    (b"\xc0\xaf", "bad_encoding"),              # an overlong form
    ("", "malformed_json"), ("{bad", "malformed_json"), ("{'a':1}", "malformed_json"),
    ('{"a":1,"a":2}', "malformed_json"), ('{"table_name":"t","data":{"x":NaN}}', "malformed_json"),
    ('﻿{"table_name":"t","data":{}}', "malformed_json"),
    ('{"table_name":"t","data":{}} trailing', "malformed_json"),
    ('{"table_name":"t","data":{}},{}]', "malformed_json"),
    ('{"table_name":"t","data":{}},"~end-of-body~"] garbage', "malformed_json"),
    ('{"table_name":"t","data":{}},"d41d8cd98f00b204e9800998ecf8427e"] garbage', "malformed_json"),
    (None, "malformed_json"),
    ("[1]", "bad_envelope"), ('{"table_name":"t"}', "bad_envelope"), ('{"table_name":"t","data":5}', "bad_envelope"),
    ('{"data":{}}', "bad_table_name"), ('{"table_name":7,"data":{}}', "bad_table_name"),
    ('{"table_name":"../x","data":{}}', "bad_table_name"), ('{"table_name":"Login\\n","data":{}}', "bad_table_name"),
    ('{"table_name":"t","data":{"a.b":1}}', "bad_field_name"), ('{"table_name":"t","data":{"a":1,"A":2}}', "bad_field_name"),
    ('{"table_name":"t","data":{"ingest_batch_id":1}}', "bad_field_name"),
    ('{"table_name":"t","data":{"event_time":1705314030123}}', "bad_timestamp"),
    ('{"table_name":"t","data":{"event_time":"32-01-2024 10:20:30.123"}}', "bad_timestamp"),
    ('{"table_name":"t","data":{"event_time":"2024-01-15T10:20:30.123Z"}}', "bad_timestamp"),
    ('{"table_name":"t","data":{"event_time":"15-01-2024 10:20:30.12"}}', "bad_timestamp"),
    ('{"table_name":"t","data":{"timezone":"UTC"}}', "bad_timestamp"),
    ('{"table_name":"t","data":{"o":{"x":1}}}', "unsupported_type"), ('{"table_name":"t","data":{"o":[{"x":1}]}}', "unsupported_type"),
    ('{"table_name":"t","data":{"o":[[1]]}}', "unsupported_type"), ('{"table_name":"t","data":{"o":[null,1]}}', "unsupported_type"),
]


def test_bad_messages(spark):
    df = analyze_messages(frame(spark, [p for p, _ in BAD]))
    got = {r.message_id: r.reason for r in df.select("message_id", "reason").collect()}
    for i, (payload, reason) in enumerate(BAD):
        assert got[i + 1] == reason, (payload, got[i + 1])
        assert model.analyze(payload if payload is None or isinstance(payload, bytes) else payload.encode())["reason"] == reason


def test_types(spark):
    body = ('{"table_name":"T","data":{"s":"1","n":1,"f":1.5,"e":1e3,"id":9007199254740993,"b":true,'
            '"event_time":"15-01-2024 10:20:30.123","other_time":"2024-01-15 10:20:30.123","eventTime":"x",'
            '"ax":["x"],"an":[1,2],"ab":[true],"z":null,"y":[]}}')
    for integers, id_type in [(False, "FLOAT64"), (True, "INT64")]:
        df = analyze_messages(frame(spark, [body]), integers=integers)
        row = df.select("table_name", "reason", F.expr("transform(cells, c -> concat_ws(':', c.field, c.type, c.mode))")
                        .alias("c"), F.expr("filter(fields, x -> x.is_time)").alias("t")).first()
        assert row.table_name == "t" and row.reason is None
        cells = dict((c.split(":")[0], c.split(":", 1)[1]) for c in row.c)
        assert cells["s"] == "STRING:NULLABLE"
        assert cells["f"] == "FLOAT64:NULLABLE" and cells["e"] == "FLOAT64:NULLABLE"
        assert cells["n"] == ("INT64:NULLABLE" if integers else "FLOAT64:NULLABLE")
        assert cells["id"] == f"{id_type}:NULLABLE"
        assert cells["b"] == "BOOL:NULLABLE"
        assert cells["event_time"] == "TIMESTAMP:NULLABLE" and cells["other_time"] == "TIMESTAMP:NULLABLE"
        assert cells["eventtime"] == "STRING:NULLABLE"
        assert cells["ax"] == "STRING:REPEATED" and cells["ab"] == "BOOL:REPEATED"
        assert cells["table_name"] == "STRING:NULLABLE"
        assert "z" not in cells and "y" not in cells
        ts = {t.field: t.ts for t in row.t}
        assert ts["event_time"] == ts["other_time"] == dt.datetime(2024, 1, 15, 10, 20, 30, 123000)


def test_excluded_time_name_is_a_string(spark):
    df = analyze_messages(frame(spark, ['{"table_name":"t","data":{"timezone":"UTC"}}']), exclude=["timezone"])
    row = df.select("reason", F.expr("transform(cells, c -> c.type)").alias("t")).first()
    assert row.reason is None and row.t == ["STRING", "STRING"]


ORDERED = [
    ('{"a": 1, "b": "x"}', "create", "stored"),
    ('{"b": "y", "a": 2}', "direct", "stored"),
    ('{"a": 3}', "direct", "stored"),
    ('{"a": 4, "c": true}', "evolve", "stored"),
    ('{"a": "5"}', "conflict", "stored"),
    ('{"a": "six"}', "conflict", "dead_letter"),
    ('{"b": 7, "d": "new"}', "conflict", "stored"),
    ('{"a": 8, "table_name": "other"}', "direct", "stored"),
    ('{"e": 9, "o": {"x": 1}}', "invalid", "dead_letter"),
]


@pytest.mark.parametrize("atomic", [False, True])
def test_ordered_evolution(spark, atomic):
    payloads = ['{"table_name":"t","data":%s}' % d for d, _, _ in ORDERED]
    plan = I.plan_batch(I.stream_input(frame(spark, payloads)), [], atomic=atomic)
    got = {r.message_id: (r.route, r.outcome, r.final_reason) for r in plan.judged.collect()}
    cols = {r["column_name"]: (r["type"], r["mode"]) for r in plan.new_rows}
    plan.release()
    for i, (_, route, outcome) in enumerate(ORDERED):
        want = (route, outcome)
        if atomic and i == 6:
            want = ("conflict", "dead_letter")
        assert got[i + 1][:2] == want, (i + 1, got[i + 1])
    assert got[6][2] == "type_mismatch"
    assert got[9][2] == "unsupported_type"
    if atomic:
        assert got[7][2] == "unknown_field"
        assert set(cols) == {"a", "b", "table_name", "c"}
    else:
        assert cols == {"a": ("FLOAT64", "NULLABLE"), "b": ("STRING", "NULLABLE"), "table_name": ("STRING", "NULLABLE"),
                        "c": ("BOOL", "NULLABLE"), "d": ("STRING", "NULLABLE")}
    m_msgs = [(i + 1, i, p.encode()) for i, p in enumerate(payloads)]
    want_model, _ = model.ingest(m_msgs, atomic=atomic)
    assert {k: v[1:4] for k, v in want_model.items()} == got


def test_conversions(spark):
    # Values arriving into columns of other types; the first message of each table fixes the type.
    payloads = [
        '{"table_name":"s","data":{"v":"text"}}', '{"table_name":"s","data":{"v":7}}',
        '{"table_name":"s","data":{"v":26.0}}', '{"table_name":"s","data":{"v":true}}',
        '{"table_name":"d","data":{"v":1.5}}', '{"table_name":"d","data":{"v":"12.5"}}',
        '{"table_name":"d","data":{"v":"n/a"}}', '{"table_name":"d","data":{"v":false}}',
        '{"table_name":"b","data":{"v":true}}', '{"table_name":"b","data":{"v":"true"}}',
        '{"table_name":"b","data":{"v":"yes"}}', '{"table_name":"r","data":{"v":["x"]}}',
        '{"table_name":"r","data":{"v":"x"}}', '{"table_name":"r","data":{"v":["y", 1]}}',
        '{"table_name":"n","data":{"v":[1, "x"]}}',
    ]
    plan = I.plan_batch(I.stream_input(frame(spark, payloads)), [])
    got = {r.message_id: (r.outcome, r.final_reason) for r in plan.judged.collect()}
    vals = {r.message_id: r.v for r in plan.judged.select(
        "message_id", F.expr("filter(judged, x -> x.field = 'v')[0].val").alias("v")).collect()}
    plan.release()
    assert [got[i][0] for i in range(1, 16)] == [
        "stored", "stored", "stored", "stored", "stored", "stored", "dead_letter", "dead_letter",
        "stored", "stored", "dead_letter", "stored", "dead_letter", "stored", "dead_letter"]
    assert vals[2].s == "7" and vals[3].s == "26.0" and vals[4].s == "true"
    assert vals[6].d == 12.5 and vals[10].b is True and vals[14].ls == ["y", "1"]


def test_verdicts_need_no_converted_values(spark):
    payloads = ['{"table_name":"t","data":{"a":1,"l":[1]}}', '{"table_name":"t","data":{"a":2,"l":[2,"x"]}}',
                '{"table_name":"t","data":{"a":"3","l":["4"]}}', '{"table_name":"t","data":{"a":"x","l":[5]}}']
    plan = I.plan_batch(I.stream_input(frame(spark, payloads)), [])
    assert "val" not in plan.verdicts.schema["judged"].dataType.elementType.names
    verdicts = plan.verdicts.selectExpr("message_id", "outcome", "final_location", "exists(judged, x -> x.retyped)")
    # The second message's array has the type of its column, but not each of its elements has.
    assert sorted(tuple(r) for r in verdicts.collect()) == [
        (1, "stored", None, False), (2, "dead_letter", "l", False), (3, "stored", None, True), (4, "dead_letter", "a", True)]
    plan.release()


def test_dead_letter_records(spark):
    from ingestra.operators.routing import format_dead_letters
    payloads = ['{"table_name":"t","data":{"a":1}}', '{"table_name":"t","data":{"a":"x"}}', "{bad",
                '{"table_name":"../x","data":{"a":1}}']
    plan = I.plan_batch(I.stream_input(frame(spark, payloads)), [])
    rows = {r.message_id: r for r in format_dead_letters(plan.judged).collect()}
    plan.release()
    assert set(rows) == {2, 3, 4}
    mismatch = json.loads(rows[2].record)
    assert set(mismatch) == {"error", "data", "table"}
    assert mismatch["error"]["reason"] == "type_mismatch" and mismatch["error"]["location"] == "a"
    assert mismatch["data"] == {"a": "x"} and mismatch["table"] == "t"
    malformed = json.loads(rows[3].record)
    assert malformed["data"] is None and malformed["table"] is None
    assert json.loads(rows[4].record)["data"] == {"a": 1}


def test_only_fields_named_as_times_are_read_as_times(spark):
    time = '"01-03-2026 10:00:00.000"'
    messages = spark.createDataFrame([(bytearray(f'{{"table_name": "t", "data": {{"a": {time}, "a_time": {time}}}}}'.encode()),)], "payload binary")
    fields = analyze_messages(messages).selectExpr("inline(fields)").select("field", "type", "ts").collect()
    assert {(f.field, f.type, f.ts is None) for f in fields} == {("a", "STRING", True), ("a_time", "TIMESTAMP", False)}


def test_column_type_of_a_value_is_looked_up_once(spark):
    found = typed_value_sql("v", "vt", "type", "mode")
    assert found.startswith("CASE WHEN type = 'STRING'") and found.count("type = 'STRING'") == 2  # nullable and repeated
    value = spark.sql(f"""SELECT {found} AS val FROM (SELECT parse_json('"1.5"') AS v, 'STRING' AS vt, 'FLOAT64' AS type, 'NULLABLE' AS mode)""")
    assert {name: x for name, x in value.first().val.asDict().items() if x is not None} == {"d": 1.5}


def test_names_are_compared_once_for_each_message(spark):
    """A search for colliding names inside the loop over the fields would run again for every field."""
    messages = spark.createDataFrame([(bytearray(b'{"table_name":"t","data":{"a":1}}'),)], "payload binary")
    plan = analyze_messages(messages).select("fields")._jdf.queryExecution().optimizedPlan().toString()
    assert "array_distinct" in plan
    assert not any("array_distinct" in line and "map_entries" in line for line in plan.splitlines())


def test_small_batch_is_cached_in_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        plan = I.plan_batch(I.stream_input(frame(spark, ['{"table_name":"t","data":{"a":1}}', '{"table_name":"t","data":{"a":2}}'])), [])
        partitions = plan.analyzed.select("seq").rdd.getNumPartitions()
        plan.release()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert partitions < 10
