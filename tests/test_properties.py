"""Random feeds: the parallel judge equals the sequential model, and nothing is lost."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ingestra.plans import ingest as I
from tests import model

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Field names (made up for the test): plain, time-named, a case twin, a bad name and the reserved one.
NAMES = ["a", "b", "A", "event_time", "eventTime", "tags", "a.b", "ingest_batch_id", "c"]
TIMES = ["15-01-2024 10:20:30.123", "2024-01-15 10:20:30.123", "soon", "32-01-2024 10:20:30.123"]

scalars = st.one_of(st.integers(-5, 5), st.floats(-3, 3, allow_nan=False, width=32).map(lambda f: round(f, 2)),
                    st.booleans(), st.sampled_from(["x", "12.5", "true", "7"]), st.none())
values = st.one_of(scalars, st.lists(scalars, max_size=3), st.just({"k": 1}), st.sampled_from(TIMES))
data = st.dictionaries(st.sampled_from(NAMES), values, max_size=4)
envelope = st.tuples(st.sampled_from(["t", "u", "T", "bad name"]), data)
feeds = st.lists(envelope, min_size=1, max_size=25)


def _payload(table, fields):
    return json.dumps({"table_name": table, "data": fields}).encode()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=feeds, atomic=st.booleans())
def test_judge_equals_model(spark, feed, atomic):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i // 2), None, _payload(t, d)) for i, (t, d) in enumerate(feed)]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, ordering_key string, payload binary")
    plan = I.plan_batch(I.stream_input(df), [], atomic=atomic)
    got = {r.message_id: (r.table_name, r.route, r.outcome, r.final_reason, r.final_location)
           for r in plan.judged.select("message_id", "table_name", "route", "outcome", "final_reason",
                                       "final_location").collect()}
    plan.release()
    want, _ = model.ingest([(m, pt, p) for m, pt, _, p in rows], atomic=atomic)
    assert got == want
    assert sum(1 for v in got.values() if v[2] in ("stored", "dead_letter")) == len(rows)
