"""Landed JSON-lines files: cleaning, blank lines and duplicate uploads (rows made up for the test)."""

import datetime as dt

from ingestra.sources.export_lines import export_file_inventory, read_export_lines

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
GOOD = '{"table_name":"login","data":{"platform":"web"}}'


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no long, file_modified timestamp, line string")


def test_cleaning_and_reasons(spark):
    df = lines(spark, [
        ("a.jsonl", 1, T0, "\ufeff" + GOOD + "\r"),         # BOM on the first line, Windows line end
        ("a.jsonl", 2, T0, "   \t"),                       # blank
        ("a.jsonl", 3, T0, "\ufeff" + GOOD),               # a BOM after line 1 is kept, so malformed
        ("a.jsonl", 4, T0, "\t" + GOOD + "  "),
        ("a.jsonl", 5, T0, '[1]'),
        ("a.jsonl", 6, T0, '{"table_name":"login","da'),   # cut last line
    ])
    got = {r.line_no: (r.body, r.reason) for r in read_export_lines(df).collect()}
    assert set(got) == {1, 3, 4, 5, 6}
    assert got[1] == (GOOD, None) and got[4] == (GOOD, None)
    assert got[3][1] == "malformed_json" and got[6][1] == "malformed_json"
    assert got[5][1] == "bad_envelope"


def test_inventory_finds_second_upload(spark):
    rows = []
    for path, when in [("f.jsonl", T0), ("f (1).jsonl", T0 + dt.timedelta(hours=1)), ("g.jsonl", T0)]:
        body = [GOOD, "", "{bad"] if path != "g.jsonl" else [GOOD, "{bad", ""]
        rows += [(path, i + 1, when, text) for i, text in enumerate(body)]
    got = {r.file_path: r for r in export_file_inventory(lines(spark, rows)).collect()}
    assert got["f (1).jsonl"].duplicate_of == "f.jsonl"
    assert got["f.jsonl"].duplicate_of is None and got["g.jsonl"].duplicate_of is None
    assert (got["f.jsonl"].lines, got["f.jsonl"].blank_lines, got["f.jsonl"].bad_lines) == (3, 1, 1)
