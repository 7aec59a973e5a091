"""Campaign uplift against periods counted by hand."""

from __future__ import annotations

import datetime as dt
import random

from shiftcast.operators.campaigns import campaign_demand_uplift


def test_uplift_equals_a_plain_sum_over_days_with_gaps(spark):
    draw, first = random.Random(5), dt.date(2024, 1, 1)
    orders = {(place, n, hour): draw.randint(1, 9) for place in range(4) for n in range(60) for hour in (9, 20) if draw.random() < 0.4}
    demand = spark.createDataFrame([(p, first + dt.timedelta(days=n), h, o) for (p, n, h), o in orders.items()], "place_id BIGINT, date DATE, hour INT, orders BIGINT")
    periods = {i: (draw.randrange(5), start, start + draw.randrange(20)) for i, start in enumerate(draw.choices(range(-10, 70), k=200))}
    campaigns = spark.createDataFrame(
        [(i, p, "promo", 1704067200 + a * 86400, 1704067200 + b * 86400) for i, (p, a, b) in periods.items()],
        "id BIGINT, place_id BIGINT, type STRING, start_date_time BIGINT, end_date_time BIGINT",
    )
    found = {r["campaign_id"]: (r["orders_during"], r["orders_before"]) for r in campaign_demand_uplift(demand, campaigns).collect()}

    def plain(place: int, start: int, end: int) -> int:
        return sum(o for (p, n, _), o in orders.items() if p == place and start <= n <= end)

    back = {i: 7 * -(-(b - a + 1) // 7) for i, (_, a, b) in periods.items()}
    assert found == {i: (plain(p, a, b), plain(p, a - back[i], b - back[i])) for i, (p, a, b) in periods.items()}
    assert campaign_demand_uplift(demand.limit(0), campaigns).where("orders_during = 0 and uplift_pct is null").count() == 200


def test_uplift_compares_the_same_weekdays(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    seconds = lambda n: n * 86400 + 1704067200
    # 2 orders a day for four weeks, 3 from the third week on.
    demand = spark.createDataFrame([(1, day(n), 9, 2 if n < 14 else 3) for n in range(28)], "place_id BIGINT, date DATE, hour INT, orders BIGINT")
    campaigns = spark.createDataFrame(
        [
            (1, 1, " promo ", seconds(14), seconds(15)),
            (1, 1, " promo ", seconds(14), seconds(15)),  # a repeated row
            (2, 1, "long", seconds(14), seconds(21)),  # 8 days, so 14 days back
            (3, 1, "early", seconds(3), seconds(4)),  # the days before are not known
            (4, 2, "quiet", seconds(14), seconds(14)),
            (5, 1, "reversed", seconds(9), seconds(8)),
            (6, None, "nowhere", seconds(9), seconds(9)),
        ],
        "id BIGINT, place_id BIGINT, type STRING, start_date_time BIGINT, end_date_time BIGINT",
    )
    rows = campaign_demand_uplift(demand, campaigns).orderBy("campaign_id").collect()
    got = [(r["campaign_id"], r["type"], r["days"], r["orders_during"], r["orders_before"], r["uplift_pct"]) for r in rows]
    assert got == [(1, "promo", 2, 6, 4, 50.0), (2, "long", 8, 24, 16, 50.0), (3, "early", 2, 4, 0, None), (4, "quiet", 1, 0, 0, None)]
