"""Profiles and reports against brute-force computations and DuckDB reference SQL."""

import collections
import json
import os

import duckdb
import pytest

from ingestra import jobs
from ingestra.oracle import ORACLE_SQL
from tests import model


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "odd")


def _model_messages(spark, folder):
    seen = {}
    for r in jobs.messages(spark, folder).collect():
        seen.setdefault(r.message_id, r)
    return seen


def test_field_kind_mix_matches_brute_force(spark, small):
    got = {(r.table_name, r.field): (r.n_string, r.n_number, r.n_boolean, r.n_array, r.n_object, r.n_null)
           for r in jobs.field_kind_mix(spark, small).collect()}
    want = collections.defaultdict(lambda: [0] * 6)
    order = ["string", "number", "boolean", "array", "object", "null"]
    for r in _model_messages(spark, small).values():
        a = model.analyze(r.payload)
        if a["table"] is None:
            continue
        data = json.loads(bytes(r.payload).decode())["data"]
        for k, v in data.items():
            if k == "table_name":
                continue
            want[(a["table"], k.lower())][order.index(model.kind(v))] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_reconcile_law(spark, small):
    rows = jobs.reconcile_counts(spark, small).collect()
    assert all(r.messages == r.stored + r.dead_letters for r in rows)
    assert sum(r.messages for r in rows) == len(_model_messages(spark, small))


def test_sample_per_table_counts(spark, small):
    sample = jobs.sample_per_table(spark, small).collect()
    per_table = collections.Counter(r.table_name for r in sample)
    sizes = collections.Counter()
    for r in _model_messages(spark, small).values():
        t = model.analyze(r.payload)["table"]
        if t:
            sizes[t] += 1
    assert per_table == {t: min(100, n) for t, n in sizes.items()}
    assert len({r.message_id for r in sample}) == len(sample)


def test_heavy_keys_cover_every_one_percent_key(spark, small):
    got = {(r.day, r.ordering_key): r.messages for r in jobs.approx_heavy_keys(spark, small).collect()}
    per_day = collections.Counter()
    per_key = collections.Counter()
    for r in _model_messages(spark, small).values():
        if r.ordering_key:
            per_day[r.publish_time.date()] += 1
            per_key[(r.publish_time.date(), r.ordering_key)] += 1
    for (day, key), n in per_key.items():
        if n >= 0.01 * per_day[day]:
            assert (day, key) in got
    for (day, key), est in got.items():
        assert per_key[(day, key)] >= 0.005 * per_day[day]
        assert abs(est - per_key[(day, key)]) <= 0.005 * per_day[day] + 1


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_oracle_sql(spark, small, name):
    con = duckdb.connect()
    for table in ["messages", "known_columns", "export_lines", "dead_letter_messages"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(small, table)}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    want = sorted(tuple(str(v) for v in row) for row in con.execute(ORACLE_SQL[name]).fetchall())
    got_df = getattr(jobs, name)(spark, small)
    got = sorted(tuple(str(v) for v in row) for row in got_df.collect())
    assert len(got) == len(want)
    # Times print differently in the two engines; compare the other columns exactly.
    def strip(rows):
        return [tuple(v for v in r if ":" not in v) for r in rows]
    assert strip(got) == strip(want)


def test_conflicts_by_app_version_add_up(spark, small):
    by_version = jobs.conflicts_by_app_version(spark, small).collect()
    conflicts = jobs.find_type_conflicts(spark, small).collect()
    assert sum(r.messages for r in by_version) == len(conflicts)
    assert sum(r.coercible for r in by_version) == sum(1 for r in conflicts if r.coercible)


@pytest.mark.parametrize("report", [jobs.flatten_events, jobs.infer_schemas, jobs.field_kind_mix, jobs.shape_catalog,
                                    jobs.normalize_event_times, jobs.payload_size_stats, jobs.parse_envelopes])
def test_reports_shuffle_no_bodies(spark, small, report):
    plan = report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [message_id" in line]
    assert grouped
    assert not any(f"first({wide}#" in line for line in grouped for wide in ("payload", "fields", "cells", "data_raw"))
