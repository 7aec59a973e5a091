"""Profiles of a small made-up history and schedule, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shiftcast.functions.calendar import with_calendar_features
from shiftcast.operators import demand as D
from shiftcast.operators import evaluation as E
from shiftcast.operators import rollups as R
from shiftcast.operators import schedule as S

JAN = lambda day: dt.date(2024, 1, day)


@pytest.fixture(scope="module")
def demand(spark):
    rows = [(1, JAN(8), 9, "Monday", 4), (1, JAN(8), 12, "Monday", 1), (1, JAN(15), 9, "Monday", 2), (2, JAN(9), 9, "Tuesday", 7), (3, JAN(9), 20, "Tuesday", 7)]
    return spark.createDataFrame(rows, D.DEMAND_SCHEMA).cache()


@pytest.fixture(scope="module")
def schedule(spark):
    rows = [(1, JAN(13), 9, 20), (1, JAN(13), 10, 9), (1, JAN(20), 9, 40), (1, JAN(14), 19, 0)]
    return S.build_schedule(with_calendar_features(spark.createDataFrame(rows, "place_id long, date date, hour int, predicted_orders long"))).cache()


def rows_of(df, *columns) -> list[tuple]:
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_history_profiles(demand):
    assert rows_of(D.dataset_stats(demand)) == [(5, 3, JAN(8), JAN(15), 21)]
    assert rows_of(D.place_stats(demand)) == [(1, 7, pytest.approx(7 / 3)), (2, 7, 7.0), (3, 7, 7.0)]
    assert rows_of(D.top_places(demand, 2)) == [(1, 1, 7), (2, 2, 7)]
    assert rows_of(D.list_places(demand)) == [(1,), (2,), (3,)]
    assert rows_of(D.history_summary(demand)) == [(1, 3, 2.33, 4), (2, 1, 7.0, 7), (3, 1, 7.0, 7)]
    assert rows_of(D.hourly_pattern(demand)) == [(1, 9, 3.0), (1, 12, 1.0), (2, 9, 7.0), (3, 20, 7.0)]
    assert rows_of(D.weekday_pattern(demand)) == [(1, 0, "Monday", 2.3), (2, 1, "Tuesday", 7.0), (3, 1, "Tuesday", 7.0)]


def test_residuals(spark):
    scored = spark.createDataFrame([(1.0,), (3.0,), (-1.0,)], "residual double")
    assert rows_of(E.residual_stats(scored)) == [(1.0, 2.0, -1.0, 3.0)]
    assert rows_of(E.residual_histogram(scored, 2)) == [(0, -1.0, 1.0, 1), (1, 1.0, 3.0, 2)]


def test_schedule_rollups(demand, schedule):
    timeline = rows_of(S.schedule_timeline(schedule), "slot_start", "label", "predicted_orders", "staff_needed")
    assert timeline[0] == (dt.datetime(2024, 1, 13, 9), "Sat 9:00", 20, 3) and timeline[-1] == (dt.datetime(2024, 1, 20, 9), "Sat 9:00", 40, 5)
    by_shift = rows_of(R.weekday_shift_summary(schedule), "day_of_week", "day_name", "shift", "orders", "staff_needed")
    assert by_shift == [(5, "Saturday", "Morning", 69, 5), (6, "Sunday", "Evening", 0, 2)]
    kpis = R.kpis_with_history(R.schedule_kpis(schedule), D.place_stats(demand))
    assert rows_of(kpis) == [(1, 69, 3.0, 5, 3, pytest.approx(7 / 3))]
    saturday, sunday = R.demand_heatmap(schedule).orderBy("day_of_week").collect()
    assert (saturday["h9"], saturday["h10"], saturday["h11"]) == (30.0, 9.0, 0.0) and sunday["h19"] == 0.0
