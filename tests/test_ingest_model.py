"""Ingestion outcomes against the sequential brute-force model."""

import os

import pytest

from ingestra.plans import ingest as I
from ingestra.sources.messages import read_messages_batch
from tests import model


def _model_inputs(spark, folder):
    msgs = [(r.message_id, r.publish_time, r.payload) for r in
            read_messages_batch(spark, os.path.join(folder, "messages.parquet")).collect()]
    known = [(r.table_name, r.column_name, r.data_type, r.column_mode) for r in
             spark.read.parquet(os.path.join(folder, "known_columns.parquet")).orderBy("table_name", "ordinal_position").collect()]
    return msgs, known


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("atomic", [False, True])
def test_outcomes_match_model(spark, data_dir, sub, atomic):
    folder = os.path.join(data_dir, sub)
    msgs = read_messages_batch(spark, os.path.join(folder, "messages.parquet"))
    known = spark.read.parquet(os.path.join(folder, "known_columns.parquet"))
    plan = I.plan_batch(I.stream_input(msgs), I.seed_rows(known), atomic=atomic)
    got = {r.message_id: (r.table_name, r.route, r.outcome, r.final_reason, r.final_location)
           for r in plan.judged.select("message_id", "table_name", "route", "outcome",
                                       "final_reason", "final_location").collect()}
    plan.release()
    m_msgs, m_known = _model_inputs(spark, folder)
    want, _ = model.ingest(m_msgs, m_known, atomic=atomic)
    assert len(got) == len(want)
    diffs = [(k, got[k], want[k]) for k in want if got.get(k) != want[k]]
    assert not diffs[:20], diffs[:20]


def test_routing_reports_match_model(spark, data_dir):
    from ingestra.operators import routing as RT
    from ingestra.plans import reports as REP
    folder = os.path.join(data_dir, "odd")
    msgs = read_messages_batch(spark, os.path.join(folder, "messages.parquet"))
    known = spark.read.parquet(os.path.join(folder, "known_columns.parquet"))
    plan = I.plan_batch(I.stream_input(msgs), I.seed_rows(known))
    exists = {r.message_id: r.exists for r in RT.route_by_existence(plan.judged).collect()}
    compare = {r.message_id: r for r in RT.compare_schemas(plan.judged).collect()}
    new = {(r.message_id, r.field) for r in RT.find_new_columns(plan.judged).collect()}
    retyped = {(r.message_id, r.field) for r in RT.find_type_conflicts(plan.judged).collect()}
    created = {r.table_name: (r.message_id, r.column_list) for r in REP.create_tables(plan).collect()}
    plan.release()
    m_msgs, m_known = _model_inputs(spark, folder)
    outcomes, _ = model.ingest(m_msgs, m_known)
    facts = model.details
    assert exists == {m: f["exists"] for m, f in facts.items()}
    routed = {m for m, o in outcomes.items() if o[1] in ("direct", "evolve", "conflict")}
    assert set(compare) == routed
    for m in routed:
        f, c = facts[m], compare[m]
        assert (c.n_fields, c.n_same, c.n_new, c.n_retyped, c.n_columns) == (
            f["n_fields"], len(f["same"]), len(f["new"]), len(f["retyped"]), f["n_columns"]), m
    assert new == {(m, x) for m in routed if outcomes[m][1] in ("evolve", "conflict") for x in facts[m]["new"]}
    assert retyped == {(m, x) for m in routed for x in facts[m]["retyped"]}
    want_created = {outcomes[m][0]: (m, ",".join(f["created"])) for m, f in facts.items() if "created" in f}
    assert created == want_created
