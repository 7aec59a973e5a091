"""Core rules against brute-force Python versions on small generated tables
with nulls, ties and repeated keys."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiftcast.operators.cleaning import keep_latest
from shiftcast.operators.features import chronological_split

SLOW = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), small, small, st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""]))), max_size=40)


def _brute_latest(rows):
    """Per key: greatest version (nulls last), then the other columns ascending, nulls last."""

    def asc(v):
        return (v is None, v if v is not None else 0)

    best = {}
    for r in rows:
        key = (r[1] is None, -(r[1] if r[1] is not None else 0), asc(r[2]), (r[3] is None, r[3] or ""))
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted((v[1] for v in best.values()), key=repr)


@SLOW
@given(rows=rows_strategy)
def test_keep_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id BIGINT, updated BIGINT, x BIGINT, s STRING")
    got = sorted((tuple(r) for r in keep_latest(df).collect()), key=repr)
    assert got == _brute_latest(rows)


@SLOW
@given(keys=st.sets(st.tuples(st.integers(1, 7), st.integers(1, 3), st.integers(0, 23)), max_size=60))
def test_split_matches_sorted_cut(spark, keys):
    rows = [(p, dt.date(2024, 1, d), h, "x", 1) for d, p, h in keys]
    df = spark.createDataFrame(rows, "place_id BIGINT, date DATE, hour INT, weekday STRING, orders BIGINT")
    out = chronological_split(df.repartition(3)).collect()
    ordered = sorted((r[1], r[0], r[2]) for r in rows)
    n_train = math.floor(len(rows) * 0.8)
    want_train = set(ordered[:n_train])
    got_train = {(r["date"], r["place_id"], r["hour"]) for r in out if r["split"] == "train"}
    assert got_train == want_train
    assert len(out) == len(rows)
