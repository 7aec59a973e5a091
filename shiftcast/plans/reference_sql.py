"""Reference SQL (DuckDB dialect) for the deterministic jobs.

Each constant is a complete query over views named after the raw tables
(``fct_orders``, ``fct_order_items``, ``dim_users``, ...).  They restate each
job's definition in plain SQL, independently of the DataFrame code, and the
test suite compares the two on the same tables.  Jobs whose results are
learned or approximate have no reference SQL.
"""

from __future__ import annotations

# Python's str.strip() white space: Unicode separators, \t-\r, 0x1C-0x1F and NEL.
_EDGE = r"'^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$'"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, {_EDGE}, '', 'g')"


def _clean(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN {t} IN ('', 'nan', 'NaN', 'None', 'null', 'NULL') THEN NULL ELSE {t} END"


def _utc(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 0 AND 4102444800 THEN TIMESTAMP '1970-01-01' + to_seconds({c}) END"


# Orders cleaned (text trimmed, null tokens and NaN as null), newest version per id,
# counted per place, UTC date and hour.
DEMAND_CTES = f"""
orders_clean AS (
    SELECT id, place_id, user_id, created, updated,
           CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
           {_clean('status')} AS status, {_clean('order_type')} AS order_type,
           campaign_id, promise_time, received_at, {_clean('note')} AS note
    FROM fct_orders
),
orders_kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY updated DESC NULLS LAST, place_id NULLS LAST, user_id NULLS LAST, created NULLS LAST,
                     total_amount NULLS LAST, status NULLS LAST, order_type NULLS LAST, campaign_id NULLS LAST,
                     promise_time NULLS LAST, received_at NULLS LAST, note NULLS LAST) AS rn
        FROM orders_clean)
    WHERE rn = 1
),
counted_orders AS (
    SELECT id, place_id,
           DATE '1970-01-01' + CAST(created // 86400 AS INTEGER) AS date,
           CAST((created % 86400) // 3600 AS INTEGER) AS hour
    FROM orders_kept
    WHERE place_id IS NOT NULL AND created BETWEEN 0 AND 4102444800
),
hourly_demand AS (
    SELECT place_id, date, hour, dayname(date) AS weekday, count(*) AS orders
    FROM counted_orders GROUP BY place_id, date, hour
)"""

HOURLY_DEMAND = f"WITH {DEMAND_CTES} SELECT * FROM hourly_demand"

DATASET_STATS = f"""WITH {DEMAND_CTES}
SELECT count(*) AS records, count(DISTINCT place_id) AS places, min(date) AS first_date,
       max(date) AS last_date, CAST(sum(orders) AS BIGINT) AS total_orders
FROM hourly_demand"""

PLACE_STATS = f"""WITH {DEMAND_CTES}
SELECT place_id, CAST(sum(orders) AS BIGINT) AS total_orders, avg(orders) AS avg_hourly_orders
FROM hourly_demand GROUP BY place_id"""

TOP_PLACES = f"""WITH {DEMAND_CTES}
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, place_id) AS INTEGER) AS rank, place_id, total_orders
FROM (SELECT place_id, CAST(sum(orders) AS BIGINT) AS total_orders FROM hourly_demand GROUP BY place_id)
QUALIFY rank <= 10"""

LIST_PLACES = f"WITH {DEMAND_CTES} SELECT DISTINCT place_id FROM hourly_demand"

HISTORY_SUMMARY = f"""WITH {DEMAND_CTES}
SELECT place_id, count(*) AS records, round_even(avg(orders) * 100, 0) / 100 AS avg_orders,
       max(orders) AS max_orders
FROM hourly_demand GROUP BY place_id"""

HOURLY_PATTERN = f"""WITH {DEMAND_CTES}
SELECT place_id, hour, round_even(avg(orders) * 10, 0) / 10 AS avg_orders
FROM hourly_demand GROUP BY place_id, hour"""

WEEKDAY_PATTERN = f"""WITH {DEMAND_CTES}
SELECT place_id, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, dayname(date) AS day_name,
       round_even(avg(orders) * 10, 0) / 10 AS avg_orders
FROM hourly_demand GROUP BY ALL"""


def _features(d: str, h: str) -> str:
    return f"""CAST(isodow({d}) - 1 AS INTEGER) AS day_of_week, CAST(day({d}) AS INTEGER) AS day_of_month,
       CAST(month({d}) AS INTEGER) AS month, CAST(weekofyear({d}) AS INTEGER) AS week_of_year,
       CASE WHEN isodow({d}) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN {h} BETWEEN 11 AND 14 THEN 1 ELSE 0 END AS is_lunch,
       CASE WHEN {h} BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS is_dinner"""


DEMAND_FEATURES = f"""WITH {DEMAND_CTES}
SELECT place_id, date, hour, weekday, orders, {_features('date', 'hour')}
FROM hourly_demand"""

SPLIT_CTES = f"""{DEMAND_CTES},
demand_split AS (
    SELECT place_id, date, hour, weekday, orders,
           CASE WHEN row_number() OVER (ORDER BY date, place_id, hour)
                     <= floor((SELECT count(*) FROM hourly_demand) * 0.8) THEN 'train' ELSE 'test' END AS split
    FROM hourly_demand
)"""

CHRONOLOGICAL_SPLIT = f"WITH {SPLIT_CTES} SELECT * FROM demand_split"

SPLIT_SUMMARY = f"""WITH {SPLIT_CTES}
SELECT split, count(*) AS rows, count(*) / (SELECT count(*) FROM demand_split) AS share,
       min(date) AS first_date, max(date) AS last_date
FROM demand_split GROUP BY split"""

BASELINE_CTES = f"""{SPLIT_CTES},
train_means AS (
    SELECT place_id, hour, avg(orders) AS m FROM demand_split WHERE split = 'train' GROUP BY place_id, hour
),
baseline_scores AS (
    SELECT t.place_id, t.date, t.hour, t.orders,
           coalesce(round_even(m.m, 0), 0.0) AS prediction,
           t.orders - coalesce(round_even(m.m, 0), 0.0) AS residual
    FROM demand_split t LEFT JOIN train_means m ON m.place_id = t.place_id AND m.hour = t.hour
    WHERE t.split = 'test'
)"""

BASELINE_HOLDOUT_SCORES = f"WITH {BASELINE_CTES} SELECT * FROM baseline_scores"

REGRESSION_METRICS = f"""WITH {BASELINE_CTES}
SELECT n, mae, sqrt(mse) AS rmse,
       CASE WHEN var > 0 THEN 1 - mse / var WHEN mse = 0 THEN 1.0 ELSE 0.0 END AS r2,
       mean_actual, mean_predicted
FROM (SELECT count(*) AS n, avg(abs(orders - prediction)) AS mae,
             avg((orders - prediction) * (orders - prediction)) AS mse, var_pop(orders) AS var,
             avg(orders) AS mean_actual, avg(prediction) AS mean_predicted
      FROM baseline_scores)"""

RESIDUAL_STATS = f"""WITH {BASELINE_CTES}
SELECT avg(residual) AS mean, stddev_samp(residual) AS std, min(residual) AS min, max(residual) AS max
FROM baseline_scores"""

RESIDUAL_HISTOGRAM = f"""WITH {BASELINE_CTES},
bounds AS (
    SELECT CASE WHEN min(residual) = max(residual) THEN min(residual) - 0.5 ELSE min(residual) END AS lo,
           CASE WHEN min(residual) = max(residual) THEN max(residual) + 0.5 ELSE max(residual) END AS hi
    FROM baseline_scores
),
bins AS (
    SELECT CAST(b.range AS INTEGER) AS bin, lo + b.range * (hi - lo) / 50 AS lower,
           lo + (b.range + 1) * (hi - lo) / 50 AS upper
    FROM bounds, range(50) b
)
SELECT bin, lower, upper,
       (SELECT count(*) FROM baseline_scores s
        WHERE s.residual >= lower AND (s.residual < upper OR (bin = 49 AND s.residual <= upper))) AS count
FROM bins"""

# The last seven days of demand replayed as a forecast and staffed by the default policy.
REPLAY_CTES = f"""{DEMAND_CTES},
last_day AS (SELECT max(date) AS d FROM hourly_demand),
grid AS (
    SELECT p.place_id, CAST(l.d - 6 + CAST(o.range AS INTEGER) AS DATE) AS date, CAST(h.range AS INTEGER) AS hour
    FROM (SELECT DISTINCT place_id FROM hourly_demand) p, last_day l, range(7) o, range(6, 24) h
),
replay AS (
    SELECT g.place_id, g.date, g.hour, {_features('g.date', 'g.hour')},
           CAST(coalesce(d.orders, 0) AS BIGINT) AS predicted_orders,
           CAST(least(greatest(ceil(coalesce(d.orders, 0) / 8.0), 2), 15) AS INTEGER) AS staff_needed,
           CASE WHEN g.hour BETWEEN 6 AND 11 THEN 'Morning' WHEN g.hour BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN g.hour BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS shift,
           dayname(g.date) AS day_name
    FROM grid g LEFT JOIN hourly_demand d ON d.place_id = g.place_id AND d.date = g.date AND d.hour = g.hour
)"""

FORECAST_GRID = f"""WITH {DEMAND_CTES},
last_day AS (SELECT max(date) AS d FROM hourly_demand)
SELECT p.place_id, CAST(l.d + 1 + CAST(o.range AS INTEGER) AS DATE) AS date, CAST(h.range AS INTEGER) AS hour,
       {_features('CAST(l.d + 1 + CAST(o.range AS INTEGER) AS DATE)', 'h.range')}
FROM (SELECT DISTINCT place_id FROM hourly_demand) p, last_day l, range(7) o, range(6, 24) h"""

REPLAY_SCHEDULE = f"WITH {REPLAY_CTES} SELECT * FROM replay"

SCHEDULE_TIMELINE = f"""WITH {REPLAY_CTES}
SELECT place_id, date, hour, CAST(date AS TIMESTAMP) + to_hours(hour) AS slot_start,
       strftime(date, '%a') || ' ' || CAST(hour AS VARCHAR) || ':00' AS label, predicted_orders, staff_needed
FROM replay"""

DAILY_SUMMARY = f"""WITH {REPLAY_CTES}
SELECT place_id, date, any_value(day_name) AS day_name, CAST(sum(predicted_orders) AS BIGINT) AS total_orders,
       min(staff_needed) AS min_staff, max(staff_needed) AS max_staff,
       round_even(avg(staff_needed) * 10, 0) / 10 AS avg_staff
FROM replay GROUP BY place_id, date"""

SHIFT_SUMMARY = f"""WITH {REPLAY_CTES}
SELECT place_id, date, any_value(day_name) AS day_name, shift, CAST(sum(predicted_orders) AS BIGINT) AS orders,
       max(staff_needed) AS staff_needed
FROM replay GROUP BY place_id, date, shift"""

WEEKDAY_SHIFT_SUMMARY = f"""WITH {REPLAY_CTES}
SELECT place_id, any_value(day_of_week) AS day_of_week, day_name,
       CAST(CASE shift WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 ELSE 4 END AS INTEGER) AS shift_order,
       shift, CAST(sum(predicted_orders) AS BIGINT) AS orders, max(staff_needed) AS staff_needed
FROM replay GROUP BY place_id, day_name, shift"""

SCHEDULE_KPIS_CTES = f"""{REPLAY_CTES},
kpis AS (
    SELECT place_id, CAST(sum(predicted_orders) AS BIGINT) AS total_orders,
           round_even(avg(staff_needed) * 10, 0) / 10 AS avg_staff, max(staff_needed) AS peak_staff,
           count(DISTINCT date) AS days
    FROM replay GROUP BY place_id
)"""

SCHEDULE_KPIS = f"WITH {SCHEDULE_KPIS_CTES} SELECT * FROM kpis"

KPIS_WITH_HISTORY = f"""WITH {SCHEDULE_KPIS_CTES}
SELECT k.*, coalesce(h.avg_hourly_orders, 0.0) AS hist_avg_hourly_orders
FROM kpis k LEFT JOIN (SELECT place_id, avg(orders) AS avg_hourly_orders FROM hourly_demand GROUP BY place_id) h
  ON h.place_id = k.place_id"""

DEMAND_HEATMAP = f"""WITH {REPLAY_CTES}
SELECT place_id, day_of_week, any_value(day_name) AS day_name,
       {", ".join(f"coalesce(avg(predicted_orders) FILTER (WHERE hour = {h}), 0.0) AS h{h}" for h in range(6, 24))}
FROM replay GROUP BY place_id, day_of_week"""

SCHEDULE_VALIDATION = f"""WITH {REPLAY_CTES},
per_slot AS (SELECT place_id, date, hour, count(*) AS n FROM replay GROUP BY ALL),
checks AS (
    SELECT r.place_id, count(*) AS slots, count(DISTINCT r.date) AS distinct_dates,
           count(DISTINCT r.date) * 18 - (SELECT count(*) FROM per_slot s WHERE s.place_id = r.place_id AND s.hour BETWEEN 6 AND 23) AS missing_slots,
           (SELECT coalesce(sum(CASE WHEN hour BETWEEN 6 AND 23 THEN n - 1 ELSE n END), 0) FROM per_slot s WHERE s.place_id = r.place_id) AS bad_hours,
           count(*) FILTER (WHERE staff_needed IS NULL OR staff_needed <> CAST(least(greatest(ceil(predicted_orders / 8.0), 2), 15) AS INTEGER)) AS bad_staff,
           count(*) FILTER (WHERE predicted_orders IS NULL OR predicted_orders < 0) AS negative_orders
    FROM replay r GROUP BY r.place_id
)
SELECT *, missing_slots = 0 AND bad_hours = 0 AND bad_staff = 0 AND negative_orders = 0 AS valid FROM checks"""

PROFILE_CTES = f"""{REPLAY_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY place_id, date ORDER BY predicted_orders DESC, hour) AS peak_rn,
              row_number() OVER (PARTITION BY place_id, date ORDER BY predicted_orders, hour) AS low_rn
    FROM replay
),
profile AS (
    SELECT place_id, date, any_value(day_name) AS day_name,
           CAST(sum(predicted_orders) AS BIGINT) AS total_orders, avg(predicted_orders) AS avg_orders,
           max(hour) FILTER (WHERE peak_rn = 1) AS peak_hour,
           max(predicted_orders) FILTER (WHERE peak_rn = 1) AS peak_orders,
           max(staff_needed) FILTER (WHERE peak_rn = 1) AS peak_staff,
           max(hour) FILTER (WHERE low_rn = 1) AS low_hour,
           max(predicted_orders) FILTER (WHERE low_rn = 1) AS low_orders,
           max(staff_needed) FILTER (WHERE low_rn = 1) AS low_staff,
           min(staff_needed) AS min_staff, max(staff_needed) AS max_staff,
           max(predicted_orders) FILTER (WHERE hour BETWEEN 11 AND 14) AS lunch_peak,
           max(staff_needed) FILTER (WHERE hour BETWEEN 11 AND 14) AS lunch_max_staff,
           max(predicted_orders) FILTER (WHERE hour BETWEEN 18 AND 21) AS dinner_peak,
           max(staff_needed) FILTER (WHERE hour BETWEEN 18 AND 21) AS dinner_max_staff
    FROM ranked GROUP BY place_id, date
)"""

DAILY_PROFILE = f"WITH {PROFILE_CTES} SELECT * FROM profile"


def _shift_sql(h: str) -> str:
    return (
        f"CASE WHEN {h} BETWEEN 6 AND 11 THEN 'Morning' WHEN {h} BETWEEN 12 AND 16 THEN 'Afternoon' "
        f"WHEN {h} BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END"
    )


_ALERT_SELECT = """place_id, id, type, severity, date, day_name, CAST(hour AS INTEGER) AS hour, shift,
       CAST(current_metric AS BIGINT) AS current_metric, CAST(predicted_metric AS BIGINT) AS predicted_metric,
       action, CAST(staff_needed AS INTEGER) AS staff_needed, CAST(additional_staff AS INTEGER) AS additional_staff,
       CAST(reduction AS INTEGER) AS reduction, CAST(cost AS INTEGER) AS cost"""

_SPIKE = f"""SELECT place_id, 'spike_' || strftime(date, '%Y%m%d') || '_' || CAST(peak_hour AS VARCHAR) AS id,
       'demand_spike' AS type, CASE WHEN peak_orders > 2 * avg_orders THEN 'high' ELSE 'medium' END AS severity,
       date, day_name, peak_hour AS hour, {_shift_sql('peak_hour')} AS shift, trunc(avg_orders) AS current_metric,
       peak_orders AS predicted_metric, 'increase_staff' AS action, peak_staff AS staff_needed,
       greatest(peak_staff - 2, 0) AS additional_staff, NULL AS reduction, greatest(peak_staff - 2, 0) * 15 AS cost
FROM profile WHERE peak_orders > 1.5 * avg_orders AND peak_orders > 5"""


def _low(need: str) -> str:
    return f"""SELECT place_id, 'low_' || strftime(date, '%Y%m%d') || '_' || CAST(low_hour AS VARCHAR) AS id,
       'low_demand' AS type, 'low' AS severity, date, day_name, low_hour AS hour, {_shift_sql('low_hour')} AS shift,
       2 AS current_metric, low_orders AS predicted_metric, 'reduce_staff' AS action, {need} AS staff_needed,
       NULL AS additional_staff, 2 - {need} AS reduction, (2 - {need}) * 15 AS cost
FROM profile WHERE low_orders < 0.5 * avg_orders AND 2 - {need} > 0"""


_LOW_REQUIRED = _low("greatest(1, CAST(ceil(low_orders / 8.0) AS INTEGER))")
_LOW_SCHEDULED = _low("greatest(1, low_staff)")

_WEEKEND = """SELECT place_id, 'weekend_' || strftime(date, '%Y%m%d') AS id, 'weekend_rush' AS type, 'medium' AS severity,
       date, day_name, NULL AS hour, 'All Day' AS shift, NULL AS current_metric, total_orders AS predicted_metric,
       'prepare_weekend' AS action, max_staff AS staff_needed, NULL AS additional_staff, NULL AS reduction, NULL AS cost
FROM profile WHERE day_name IN ('Saturday', 'Sunday') AND total_orders > 50"""

_LUNCH = """SELECT place_id, 'lunch_' || strftime(date, '%Y%m%d') AS id, 'lunch_rush' AS type, 'medium' AS severity,
       date, day_name, 12 AS hour, 'Afternoon' AS shift, trunc(avg_orders) AS current_metric, lunch_peak AS predicted_metric,
       'prepare_lunch' AS action, lunch_max_staff AS staff_needed, NULL AS additional_staff, NULL AS reduction, NULL AS cost
FROM profile WHERE lunch_peak > 1.3 * avg_orders"""

_DINNER = """SELECT place_id, 'dinner_' || strftime(date, '%Y%m%d') AS id, 'dinner_rush' AS type, 'medium' AS severity,
       date, day_name, 19 AS hour, 'Evening' AS shift, trunc(avg_orders) AS current_metric, dinner_peak AS predicted_metric,
       'prepare_dinner' AS action, dinner_max_staff AS staff_needed, NULL AS additional_staff, NULL AS reduction, NULL AS cost
FROM profile WHERE dinner_peak > 1.3 * avg_orders"""

SPIKE_ALERTS = f"WITH {PROFILE_CTES} SELECT {_ALERT_SELECT} FROM ({_SPIKE})"
LOW_DEMAND_ALERTS = f"WITH {PROFILE_CTES} SELECT {_ALERT_SELECT} FROM ({_LOW_REQUIRED})"
WEEKEND_ALERTS = f"WITH {PROFILE_CTES} SELECT {_ALERT_SELECT} FROM ({_WEEKEND})"
LUNCH_ALERTS = f"WITH {PROFILE_CTES} SELECT {_ALERT_SELECT} FROM ({_LUNCH})"
DINNER_ALERTS = f"WITH {PROFILE_CTES} SELECT {_ALERT_SELECT} FROM ({_DINNER})"

ALERT_FEED_CTES = f"""{PROFILE_CTES},
all_alerts AS (
    SELECT {_ALERT_SELECT} FROM (
        {_SPIKE} UNION ALL {_LOW_SCHEDULED} UNION ALL {_WEEKEND} UNION ALL {_LUNCH} UNION ALL {_DINNER})
),
alerts AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY place_id
        ORDER BY CASE severity WHEN 'high' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END, date,
                 CASE type WHEN 'demand_spike' THEN 1 WHEN 'low_demand' THEN 2 WHEN 'weekend_rush' THEN 3
                           WHEN 'lunch_rush' THEN 4 ELSE 5 END) AS INTEGER) AS alert_rank
    FROM all_alerts
)"""

STAFFING_ALERT_FEED = f"WITH {ALERT_FEED_CTES} SELECT * FROM alerts"

ALERT_SUMMARY = f"""WITH {ALERT_FEED_CTES},
sched AS (
    SELECT place_id, CAST(sum(predicted_orders) AS BIGINT) AS total_orders, count(DISTINCT date) AS days,
           max(staff_needed) AS peak_staff, CAST(sum(staff_needed) AS BIGINT) AS labour_hours
    FROM replay GROUP BY place_id
),
counts AS (
    SELECT place_id, count(*) AS total_alerts, count(*) FILTER (WHERE severity = 'high') AS high,
           count(*) FILTER (WHERE severity = 'medium') AS medium, count(*) FILTER (WHERE severity = 'low') AS low
    FROM alerts GROUP BY place_id
)
SELECT s.place_id, coalesce(c.total_alerts, 0) AS total_alerts, coalesce(c.high, 0) AS high,
       coalesce(c.medium, 0) AS medium, coalesce(c.low, 0) AS low, s.total_orders,
       CAST(trunc(s.total_orders / s.days) AS BIGINT) AS avg_daily_orders, s.peak_staff, s.labour_hours
FROM sched s LEFT JOIN counts c ON c.place_id = s.place_id"""

# What-if requests: validity, policy bounds and period hours, then affected slots.
REPLAN_CTES = f"""{REPLAY_CTES},
periods(period, first_hour, last_hour) AS (
    VALUES ('All Day', 6, 23), ('Morning', 6, 11), ('Afternoon', 12, 16), ('Evening', 17, 21),
           ('Night', 22, 23), ('Lunch', 11, 14), ('Dinner', 18, 21)
),
requests AS (
    SELECT r.scenario_id, r.place_id, r.date, r.disruption_type, r.affected_shift,
           coalesce(r.num_calloffs, 0) AS num_calloffs, coalesce(r.demand_increase_pct, 0) AS pct,
           r.orders_per_staff AS ops, least(r.min_staff, r.max_staff) AS lo, greatest(r.min_staff, r.max_staff) AS hi,
           p.first_hour, p.last_hour
    FROM disruption_requests r JOIN periods p ON p.period = r.affected_shift
    WHERE r.place_id IS NOT NULL AND r.date IS NOT NULL
      AND r.disruption_type IN ('call_off', 'demand_spike', 'event', 'promotion') AND r.orders_per_staff >= 1
),
affected AS (
    SELECT q.*, s.hour, s.predicted_orders,
           CAST(least(greatest(ceil(s.predicted_orders / CAST(q.ops AS DOUBLE)), q.lo), q.hi) AS INTEGER) AS original_staff
    FROM requests q JOIN replay s ON s.place_id = q.place_id AND s.date = q.date
     AND s.hour BETWEEN q.first_hour AND q.last_hour
),
replanned AS (
    SELECT *,
           CASE WHEN disruption_type = 'call_off' THEN predicted_orders
                ELSE CAST(round_even(predicted_orders * (1.0 + pct / 100.0), 0) AS BIGINT) END AS new_orders,
           CASE WHEN disruption_type = 'call_off'
                THEN CAST(least(greatest(original_staff + num_calloffs, lo), hi) AS INTEGER)
                ELSE CAST(least(greatest(ceil(round_even(predicted_orders * (1.0 + pct / 100.0), 0) / CAST(ops AS DOUBLE)), lo), hi) AS INTEGER)
           END AS new_staff
    FROM affected
)"""

AFFECTED_SLOTS = f"""WITH {REPLAN_CTES}
SELECT scenario_id, place_id, date, hour, {_shift_sql('hour')} AS shift, predicted_orders, original_staff
FROM affected"""

REPLAN_CALL_OFF = f"""WITH {REPLAN_CTES}
SELECT scenario_id, place_id, date, hour, predicted_orders, original_staff, new_staff
FROM replanned WHERE disruption_type = 'call_off'"""

REPLAN_DEMAND_UPLIFT = f"""WITH {REPLAN_CTES}
SELECT scenario_id, place_id, date, hour, predicted_orders, new_orders, original_staff, new_staff
FROM replanned WHERE disruption_type <> 'call_off'"""

REPLAN_CHANGES = f"""WITH {REPLAN_CTES}
SELECT scenario_id, place_id, date, hour, {_shift_sql('hour')} AS shift, predicted_orders AS original_orders,
       new_orders, original_staff, new_staff, new_staff - original_staff AS change
FROM replanned WHERE new_staff <> original_staff"""

DISRUPTION_REPLANNING = f"""WITH {REPLAN_CTES}
SELECT q.scenario_id, q.place_id, q.date, q.disruption_type, q.affected_shift,
       count(r.hour) AS affected_slots, count(r.hour) FILTER (WHERE r.new_staff <> r.original_staff) AS changed_slots,
       CAST(coalesce(sum(r.new_staff - r.original_staff), 0) AS BIGINT) AS additional_staff_hours,
       CAST(coalesce(sum(r.new_staff - r.original_staff), 0) * 15 AS BIGINT) AS cost,
       max(r.new_orders) FILTER (WHERE q.disruption_type <> 'call_off') AS new_peak_orders
FROM requests q LEFT JOIN replanned r ON r.scenario_id = q.scenario_id
GROUP BY q.scenario_id, q.place_id, q.date, q.disruption_type, q.affected_shift"""

# Accepted alerts from the click log, their hourly increments, and the ledger.
ADJUSTMENT_CTES = f"""{ALERT_FEED_CTES},
clicks AS (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY clicked_at, action_id) AS pos FROM alert_clicks
),
last_clear AS (SELECT place_id, max(pos) AS cpos FROM clicks WHERE action = 'clear_all' GROUP BY place_id),
matched AS (
    SELECT c.place_id, c.alert_id, a.type, a.date, c.clicked_at, c.pos
    FROM clicks c LEFT JOIN last_clear l ON l.place_id = c.place_id
    JOIN alerts a ON a.place_id = c.place_id AND a.id = c.alert_id
    WHERE c.action = 'apply' AND (l.cpos IS NULL OR c.pos > l.cpos)
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY place_id, alert_id ORDER BY pos) AS k FROM matched
),
accepted AS (
    SELECT place_id, alert_id, type, date,
           CAST(row_number() OVER (PARTITION BY place_id ORDER BY pos) AS INTEGER) AS apply_order, clicked_at
    FROM firsts WHERE k = 1
),
rush_hours(type, hour) AS (
    VALUES ('weekend_rush', 10), ('weekend_rush', 11), ('weekend_rush', 12), ('weekend_rush', 13), ('weekend_rush', 14),
           ('weekend_rush', 18), ('weekend_rush', 19), ('weekend_rush', 20), ('weekend_rush', 21),
           ('lunch_rush', 11), ('lunch_rush', 12), ('lunch_rush', 13), ('lunch_rush', 14),
           ('dinner_rush', 18), ('dinner_rush', 19), ('dinner_rush', 20), ('dinner_rush', 21)
),
expanded_all AS (
    SELECT c.place_id, c.alert_id, c.apply_order, a.date, a.hour,
           CAST(greatest(1, coalesce(a.additional_staff, 0)) AS INTEGER) AS increment
    FROM accepted c JOIN alerts a ON a.place_id = c.place_id AND a.id = c.alert_id
    WHERE a.type = 'demand_spike'
    UNION ALL
    SELECT c.place_id, c.alert_id, c.apply_order, a.date, h.hour,
           CAST(CASE WHEN a.type = 'weekend_rush' THEN 1 ELSE greatest(1, a.staff_needed - 2) END AS INTEGER) AS increment
    FROM accepted c JOIN alerts a ON a.place_id = c.place_id AND a.id = c.alert_id
    JOIN rush_hours h ON h.type = a.type
),
expanded AS (
    SELECT e.* FROM expanded_all e
    WHERE EXISTS (SELECT 1 FROM replay s WHERE s.place_id = e.place_id AND s.date = e.date AND s.hour = e.hour)
),
live AS (
    SELECT s.place_id, s.date, s.hour, s.staff_needed AS original_staff,
           CAST(least(s.staff_needed + coalesce((SELECT sum(increment) FROM expanded e
                 WHERE e.place_id = s.place_id AND e.date = s.date AND e.hour = s.hour), 0), 15) AS INTEGER) AS live_staff
    FROM replay s
),
first_action AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id, date, hour ORDER BY apply_order) AS k FROM expanded)
    WHERE k = 1
),
ledger AS (
    SELECT s.place_id, s.date, s.hour, s.day_name, s.shift, s.staff_needed AS original_staff,
           CAST(least(s.staff_needed + f.increment, 15) AS INTEGER) AS new_staff,
           CAST(least(s.staff_needed + f.increment, 15) - s.staff_needed AS INTEGER) AS change, f.alert_id
    FROM replay s JOIN first_action f ON f.place_id = s.place_id AND f.date = s.date AND f.hour = s.hour
    WHERE least(s.staff_needed + f.increment, 15) <> s.staff_needed
)"""

ACCEPTED_ALERTS = f"WITH {ADJUSTMENT_CTES} SELECT * FROM accepted"
EXPAND_ACTIONS = f"WITH {ADJUSTMENT_CTES} SELECT * FROM expanded"
LIVE_SCHEDULE_AFTER_ACTIONS = f"WITH {ADJUSTMENT_CTES} SELECT * FROM live"
ADJUSTMENT_LEDGER = f"WITH {ADJUSTMENT_CTES} SELECT * FROM ledger"

OVERLAY_ADJUSTMENTS = f"""WITH {ADJUSTMENT_CTES}
SELECT s.place_id, s.date, s.hour, s.day_name, s.shift, s.predicted_orders,
       CAST(coalesce(l.new_staff, s.staff_needed) AS INTEGER) AS staff_needed, l.new_staff IS NOT NULL AS adjusted
FROM replay s LEFT JOIN ledger l ON l.place_id = s.place_id AND l.date = s.date AND l.hour = s.hour"""

ADJUSTED_KPIS = f"""WITH {ADJUSTMENT_CTES}
SELECT place_id, floor(avg(live_staff) * 10 + 0.5) / 10 AS avg_staff, max(live_staff) AS peak_staff
FROM live GROUP BY place_id"""

ADJUSTMENT_IMPACT = f"""WITH {ADJUSTMENT_CTES}
SELECT p.place_id, count(l.hour) AS adjustments, CAST(coalesce(sum(l.change), 0) AS BIGINT) AS added_staff_hours,
       CAST(coalesce(sum(l.change), 0) * 15 AS BIGINT) AS cost
FROM (SELECT DISTINCT place_id FROM replay) p LEFT JOIN ledger l ON l.place_id = p.place_id
GROUP BY p.place_id"""

# Cleaning of single tables.
LOYALTY_CODES_CLEANED = f"""
WITH prepared AS (
    SELECT DISTINCT id, user_id,
           {_utc('created')} AS created, {_utc('updated')} AS updated,
           {_utc('end_date_time')} AS end_date_time, {_utc('start_date_time')} AS start_date_time,
           place_id, points, redemptions
    FROM fct_bonus_codes
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY updated DESC NULLS LAST, user_id NULLS LAST, created NULLS LAST,
        end_date_time NULLS LAST, start_date_time NULLS LAST, place_id NULLS LAST, points NULLS LAST,
        redemptions NULLS LAST) AS rn
    FROM prepared)
WHERE rn = 1"""

CAMPAIGN_TIMES = f"""
SELECT id, {_utc('created')} AS created_at, {_utc('start_date_time')} AS start_at, {_utc('end_date_time')} AS end_at
FROM dim_campaigns"""

LATEST_USERS = f"""
WITH prepared AS (
    SELECT DISTINCT id, {_utc('created')} AS created, {_utc('updated')} AS updated, orders,
           {_clean('language')} AS language
    FROM dim_users
)
SELECT id, created, updated, orders, language FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY updated DESC NULLS LAST, created NULLS LAST, orders NULLS LAST, language NULLS LAST) AS rn
    FROM prepared)
WHERE rn = 1"""


def _profile(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {_clean(column)} AS value, count(*) AS rows "
        f"FROM {table} GROUP BY ALL"
    )


TEXT_VALUE_PROFILE = " UNION ALL ".join(
    _profile(t, c)
    for t, c in (
        ("fct_orders", "status"), ("fct_orders", "order_type"), ("dim_places", "status"),
        ("dim_users", "language"), ("dim_campaigns", "type"),
    )
)

MOST_ORDERED_ITEMS = f"""WITH {DEMAND_CTES},
lines AS (
    SELECT DISTINCT l.* FROM fct_order_items l
),
placed AS (
    SELECT l.order_id, l.item_id, l.quantity, {_trim('l.item_name')} AS item_name, c.place_id
    FROM lines l JOIN counted_orders c ON c.id = l.order_id
    WHERE l.quantity > 0
),
per_item AS (
    SELECT place_id, item_id, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
    FROM placed GROUP BY place_id, item_id
),
names AS (
    SELECT item_id, item_name FROM (
        SELECT item_id, item_name, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, item_name) AS rn
        FROM placed GROUP BY item_id, item_name)
    WHERE rn = 1
)
SELECT p.place_id, CAST(p.rank AS INTEGER) AS rank, p.item_id, n.item_name, p.units, p.orders
FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY units DESC, orders DESC, item_id) AS rank FROM per_item) p
LEFT JOIN names n ON n.item_id = p.item_id
WHERE p.rank <= 10"""

# The current-state order table: newest version per id, epoch columns as UTC timestamps.
CURRENT_ORDERS = f"""WITH {DEMAND_CTES}
SELECT id, place_id, user_id, {_utc('created')} AS created, {_utc('updated')} AS updated, total_amount,
       status, order_type, campaign_id, received_at
FROM orders_kept"""

# Candidate epoch columns of the raw tables, after names are normalized and personal columns dropped.
_EPOCH_CANDIDATES = (
    ("fct_orders", "created"), ("fct_orders", "updated"), ("fct_orders", "promise_time"),
    ("dim_places", "created"), ("dim_places", "updated"),
    ("dim_users", "created"), ("dim_users", "updated"),
    ("dim_campaigns", "created"), ("dim_campaigns", "start_date_time"), ("dim_campaigns", "end_date_time"),
    ("fct_bonus_codes", "created"), ("fct_bonus_codes", "updated"),
    ("fct_bonus_codes", "end_date_time"), ("fct_bonus_codes", "start_date_time"),
)

EPOCH_DETECTION = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count({c}) > 0 AND min({c}) >= 0 AND max({c}) <= 4102444800 AS converted,
       count({c}) AS non_null, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value
FROM {t}"""
    for t, c in _EPOCH_CANDIDATES
)

# Kept columns of each raw table after rules 1-3, as cleaned SQL expressions.
_CLEANED_COLUMNS = {
    "fct_orders": [
        "id", "place_id", "user_id", "created", "updated",
        "CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END", _clean("status"), _clean("order_type"),
        "campaign_id", "promise_time", "received_at", _clean("note"),
    ],
    "fct_order_items": ["id", "order_id", "item_id", "quantity", "CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END", _clean("item_name"), "options"],
    "dim_places": ["id", _clean("title"), _clean("timezone"), "created", "updated", _clean("status")],
    "dim_users": ["id", "created", "updated", "orders", _clean("language")],
    "dim_campaigns": ["id", "place_id", _clean("type"), _clean("title"), "created", "start_date_time", "end_date_time", "CASE WHEN isnan(budget) THEN NULL ELSE budget END"],
    "fct_bonus_codes": ["id", "user_id", "created", "updated", "end_date_time", "start_date_time", "place_id", "points", "redemptions"],
    "disruption_requests": [
        "scenario_id", "place_id", "date", _clean("disruption_type"), _clean("affected_shift"), "num_calloffs",
        "demand_increase_pct", "orders_per_staff", "min_staff", "max_staff", "requested_at",
    ],
    "alert_clicks": ["action_id", "place_id", _clean("alert_id"), _clean("action"), "clicked_at"],
}


def _distinct_rows(table: str) -> str:
    cols = ", ".join(f"{c} AS c{i}" for i, c in enumerate(_CLEANED_COLUMNS[table]))
    return f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table}))"


DUPLICATE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, {_distinct_rows(t)} AS rows_after"
    for t in _CLEANED_COLUMNS
)

# Personal-data columns of each raw table and its raw column count.
_DROPPED = {
    "fct_orders": (["customer_mobile_phone", "customer_name"], 14),
    "fct_order_items": ([], 7),
    "dim_places": (["address", "latitude", "longitude", "website"], 10),
    "dim_users": (["email", "first_name", "mobile_phone"], 8),
    "dim_campaigns": ([], 8),
    "fct_bonus_codes": ([], 9),
    "disruption_requests": ([], 11),
    "alert_clicks": ([], 5),
}
_VERSIONED = ("fct_orders", "dim_places", "dim_users", "fct_bonus_codes")


def _converted(table: str) -> str:
    cols = sorted(c for t, c in _EPOCH_CANDIDATES if t == table)
    parts = [
        f"CASE WHEN count({c}) > 0 AND min({c}) >= 0 AND max({c}) <= 4102444800 THEN ['{c}'] ELSE [] END" for c in cols
    ]
    if not parts:
        return "CAST([] AS VARCHAR[])"
    return f"(SELECT CAST(list_concat({', '.join(parts)}) AS VARCHAR[]) FROM {table})" if len(parts) > 1 else f"(SELECT CAST({parts[0]} AS VARCHAR[]) FROM {table})"


def _audit(table: str) -> str:
    dropped, n_cols = _DROPPED[table]
    distinct = _distinct_rows(table)
    if table in _VERSIONED:
        after = f"(SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM {table})"
    else:
        after = distinct
    dropped_sql = "CAST([" + ", ".join(f"'{c}'" for c in dropped) + "] AS VARCHAR[])"
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, {after} AS rows_after,
       CAST({n_cols} AS INTEGER) AS columns_before, CAST({n_cols - len(dropped)} AS INTEGER) AS columns_after,
       {dropped_sql} AS dropped_columns, {_converted(table)} AS converted_columns,
       (SELECT count(*) FROM {table}) - {distinct} AS duplicates_removed, {distinct} - {after} AS versions_removed"""


CLEANING_AUDIT = " UNION ALL ".join(_audit(t) for t in _DROPPED)

_CATALOG_TABLES = ", ".join(f"'{t}'" for t in _DROPPED)

COLUMN_NAME_MAP = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
       trim(regexp_replace(lower(column_name), '[^a-z0-9]+', '_', 'g'), '_') AS clean_name
FROM information_schema.columns WHERE table_name IN ({_CATALOG_TABLES})"""

# The personal-data names that occur in these tables.
REMOVED_COLUMNS = f"""
SELECT table_name, clean_name AS column_name FROM ({COLUMN_NAME_MAP})
WHERE clean_name IN ('customer_name', 'customer_mobile_phone', 'address', 'latitude', 'longitude', 'website',
                     'email', 'first_name', 'mobile_phone')"""

# Shifts that somebody works: newest version per id, taken, not called off, with usable times.
SHIFT_CTES = f"""shifts AS (
    SELECT place_id, employee_id, start_time, end_time FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, place_id NULLS LAST, employee_id NULLS LAST,
                                     start_time NULLS LAST, end_time NULLS LAST, status NULLS LAST, created NULLS LAST) AS rn
        FROM (SELECT * REPLACE ({_clean('status')} AS status) FROM staff_shifts))
    WHERE rn = 1 AND employee_id IS NOT NULL AND coalesce(lower(status), '') <> 'called_off'
      AND start_time BETWEEN 0 AND 4102444800 AND end_time BETWEEN 0 AND 4102444800
)"""

WEEKLY_LABOUR_COST = f"""WITH {DEMAND_CTES}, {SHIFT_CTES},
marks AS (
    SELECT place_id, employee_id, start_time AS t, 1 AS change FROM shifts WHERE end_time > start_time
    UNION ALL SELECT place_id, employee_id, end_time, -1 FROM shifts WHERE end_time > start_time
    UNION ALL SELECT DISTINCT place_id, employee_id, unnest(range(345600 + 604800 * ((start_time - 345600) // 604800), end_time + 604800, 604800)), 0
        FROM shifts WHERE end_time > start_time
),
pieces AS (
    SELECT place_id, t, lead(t) OVER w - t AS seconds, sum(change) OVER w AS on_duty
    FROM (SELECT place_id, employee_id, t, sum(change) AS change FROM marks GROUP BY ALL)
    WINDOW w AS (PARTITION BY place_id, employee_id ORDER BY t)
),
worked AS (
    SELECT place_id, date_trunc('week', to_timestamp(t) AT TIME ZONE 'UTC')::DATE AS week_start, sum(seconds) / 3600.0 AS staff_hours
    FROM pieces WHERE on_duty > 0 GROUP BY ALL
),
sold AS (
    SELECT place_id, date_trunc('week', to_timestamp(created) AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS orders,
           sum(coalesce(total_amount, 0)) AS sales
    FROM orders_kept
    WHERE place_id IS NOT NULL AND created BETWEEN 0 AND 4102444800 AND coalesce(lower(status), '') NOT IN ('cancelled', 'refunded')
    GROUP BY ALL
)
SELECT place_id, week_start, orders, round(sales, 4) AS sales, staff_hours, 15 * staff_hours AS labour_cost,
       round(CASE WHEN sales <> 0 THEN 1500 * staff_hours / sales END, 6) AS labour_pct
FROM sold JOIN worked USING (place_id, week_start)"""

OVERLOAD_WARNINGS = f"""WITH {SHIFT_CTES},
hours AS (
    SELECT place_id, employee_id, unnest(range((start_time + 3599) // 3600, end_time // 3600)) AS hour_no FROM shifts
),
staff AS (SELECT place_id, hour_no, count(DISTINCT employee_id) AS n FROM hours GROUP BY ALL),
days AS (SELECT DISTINCT place_id, hour_no // 24 AS day FROM staff),
arrivals AS (
    SELECT place_id, created // 3600 AS hour_no, id, min(received_at) AS received_at FROM fct_orders
    WHERE place_id IS NOT NULL AND created BETWEEN 0 AND 4102444800 AND epoch_us(received_at) < (created // 3600 + 1) * 3600000000
    GROUP BY ALL
),
ranked AS (
    SELECT a.*, coalesce(s.n, 0) AS n, row_number() OVER (PARTITION BY a.place_id, a.hour_no ORDER BY a.received_at) AS rn
    FROM arrivals a JOIN days d ON d.place_id = a.place_id AND d.day = a.hour_no // 24
    LEFT JOIN staff s ON s.place_id = a.place_id AND s.hour_no = a.hour_no
    WHERE a.hour_no % 24 BETWEEN 6 AND 23
)
SELECT place_id, DATE '1970-01-01' + CAST(hour_no // 24 AS INTEGER) AS date, CAST(hour_no % 24 AS INTEGER) AS hour,
       CAST(n AS INTEGER) AS rostered_staff, count(*) AS orders, min(received_at) FILTER (rn = 8 * n + 1) AS warned_at
FROM ranked GROUP BY ALL HAVING count(*) > 8 * n"""
