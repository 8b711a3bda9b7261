"""DuckDB SQL that states what each exactly-defined query returns.

Used by the tests as an independent second implementation: the same raw
tables are registered as views under their own names and each statement
must return the same rows as the Spark query of the same name.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2025-10-31 06:00:00'"
LOOKBACK = "TIMESTAMP '2025-10-30 00:00:00'"


def _n(c: str) -> str:
    return f"(CASE WHEN {c} IN ('NULL', 'null', '') THEN NULL ELSE {c} END)"


def _ts(c: str) -> str:
    n = _n(c)
    return (f"(CASE WHEN regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST({n} AS TIMESTAMP) END)")


def _num(c: str) -> str:
    n = _n(c)
    return (f"(CASE WHEN regexp_full_match({n}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({n} AS DECIMAL(38,0)) END)")


def _hours(a: str, b: str) -> str:
    return (f"(CAST(date_diff('day', CAST({a} AS DATE), CAST({b} AS DATE)) AS BIGINT) * 24 "
            f"+ hour({b}) - hour({a}))")


def _round2(s: str, n: str) -> str:
    """Exact half-up rounding of s / n to two places (s >= 0)."""
    return f"CAST(((200 * ({s}) + ({n})) // (2 * ({n}))) / 100 AS DECIMAL(18,2))"


TYPED_MOVEMENTS = f"""
SELECT {_n('container_id')} AS container_id, {_n('shipment_id')} AS shipment_id,
       {_n('terminal_id')} AS terminal_id,
       {_ts('arrival_time')} AS arrival_time, {_ts('departure_time')} AS departure_time,
       upper(replace({_n('status')}, 'ß', 'ss')) AS status, {_n('gate_id')} AS gate_id,
       {_n('crane_id')} AS crane_id, {_num('weight')} AS weight_kg,
       {_hours(_ts('arrival_time'), _ts('departure_time'))} AS dwell_hours,
       file_name, landed_at
FROM movement_feed"""

TYPED_SHIPMENTS = f"""
SELECT {_n('shipment_id')} AS shipment_id, {_n('vessel_name')} AS vessel_name,
       {_n('carrier')} AS carrier, {_n('origin_port')} AS origin_port,
       {_n('destination_port')} AS destination_port, {_ts('eta')} AS eta, {_ts('etd')} AS etd,
       {_n('voyage_no')} AS voyage_no, file_name, landed_at
FROM shipment_feed"""

TYPED_CUSTOMS = f"""
SELECT {_n('container_id')} AS container_id, {_n('import_export')} AS import_export,
       {_n('clearance_status')} AS clearance_status, {_ts('clearance_time')} AS clearance_time,
       {_n('officer_id')} AS officer_id, {_n('tariff_code')} AS tariff_code, file_name, landed_at
FROM customs_feed"""

_MOVEMENT_REASON = """CASE WHEN container_id IS NULL THEN 'MISSING_CONTAINER_ID'
     WHEN arrival_time IS NULL THEN 'INVALID_ARRIVAL_TIME'
     WHEN departure_time IS NULL THEN 'INVALID_DEPARTURE_TIME'
     WHEN dwell_hours < 0 THEN 'NEGATIVE_DWELL_TIME'
     WHEN shipment_id IS NULL THEN 'UNKNOWN' END"""
_SHIPMENT_REASON = """CASE WHEN shipment_id IS NULL THEN 'MISSING_SHIPMENT_ID'
     WHEN eta IS NULL THEN 'INVALID_ETA'
     WHEN etd IS NULL THEN 'INVALID_ETD'
     WHEN etd < eta THEN 'ETD_BEFORE_ETA' END"""
_CUSTOMS_REASON = """CASE WHEN container_id IS NULL THEN 'MISSING_CONTAINER_ID'
     WHEN clearance_time IS NULL THEN 'INVALID_CLEARANCE_TIME'
     WHEN clearance_status IS NULL THEN 'MISSING_CLEARANCE'
     WHEN upper(clearance_status) NOT IN ('CLEARED', 'HOLD', 'SCAN_REQUIRED')
          THEN 'UNKNOWN_CLEARANCE_STATUS' END"""


def _routed(typed: str, reason: str) -> str:
    return f"""
SELECT *, CASE WHEN r IS NULL THEN 'clean' ELSE 'error' END AS route, r AS error_reason,
       CASE WHEN r IS NOT NULL THEN {NOW} END AS error_logged_time
FROM (SELECT *, {reason} AS r FROM ({typed}) t) x"""


ROUTED_MOVEMENTS = _routed(TYPED_MOVEMENTS, _MOVEMENT_REASON)
ROUTED_SHIPMENTS = _routed(TYPED_SHIPMENTS, _SHIPMENT_REASON)
ROUTED_CUSTOMS = _routed(TYPED_CUSTOMS, _CUSTOMS_REASON)

M_COLS = ("container_id, shipment_id, terminal_id, arrival_time, departure_time, status, "
          "gate_id, crane_id, weight_kg, dwell_hours")
S_COLS = "shipment_id, vessel_name, carrier, origin_port, destination_port, eta, etd, voyage_no"
C_COLS = "container_id, import_export, clearance_status, clearance_time, officer_id, tariff_code"

# Views of clean rows (with lineage) that the statements below start from.
CLEAN = f"""WITH
cm AS (SELECT {M_COLS}, file_name, landed_at FROM ({ROUTED_MOVEMENTS}) r WHERE route = 'clean'),
cs AS (SELECT {S_COLS}, file_name, landed_at FROM ({ROUTED_SHIPMENTS}) r WHERE route = 'clean'),
cc AS (SELECT {C_COLS}, file_name, landed_at FROM ({ROUTED_CUSTOMS}) r WHERE route = 'clean'),
fact AS (
  SELECT m.container_id, m.shipment_id, m.terminal_id, m.arrival_time, m.departure_time,
         m.dwell_hours, m.weight_kg, s.carrier, s.vessel_name, s.origin_port,
         s.destination_port, c.import_export, c.clearance_status, c.clearance_time
  FROM cm m LEFT JOIN cs s ON m.shipment_id = s.shipment_id
            LEFT JOIN cc c ON m.container_id = c.container_id),
delay AS (
  SELECT s.shipment_id, s.carrier, s.eta AS planned_eta, a.actual_eta,
         CAST(trunc((epoch(a.actual_eta) - epoch(s.eta)) / 60) AS BIGINT) AS delay_minutes,
         a.actual_eta <= s.eta AS on_time, s.landed_at
  FROM cs s JOIN (SELECT shipment_id, min(arrival_time) AS actual_eta FROM cm GROUP BY 1) a
    ON s.shipment_id = a.shipment_id),
lag0 AS (
  SELECT c.*, (SELECT max(m.arrival_time) FROM cm m
               WHERE m.container_id = c.container_id
                 AND m.arrival_time <= c.clearance_time) AS arrival_time
  FROM cc c),
lag AS (
  SELECT container_id, clearance_status, clearance_time, arrival_time,
         {_hours('arrival_time', 'clearance_time')} AS clearance_hours,
         {_hours('arrival_time', 'clearance_time')} > 24 AS delayed,
         officer_id, tariff_code, import_export
  FROM lag0)
"""

TYPE_MOVEMENTS = f"SELECT {M_COLS} FROM ({TYPED_MOVEMENTS}) t"
TYPE_SHIPMENTS = f"SELECT {S_COLS} FROM ({TYPED_SHIPMENTS}) t"
TYPE_CUSTOMS = f"SELECT {C_COLS} FROM ({TYPED_CUSTOMS}) t"
_RC = "route, error_reason, error_logged_time"
SPLIT_MOVEMENTS = f"SELECT {M_COLS}, {_RC} FROM ({ROUTED_MOVEMENTS}) r"
SPLIT_SHIPMENTS = f"SELECT {S_COLS}, {_RC} FROM ({ROUTED_SHIPMENTS}) r"
SPLIT_CUSTOMS = f"SELECT {C_COLS}, {_RC} FROM ({ROUTED_CUSTOMS}) r"

DIM_CONTAINER = CLEAN + "SELECT DISTINCT container_id FROM cm"
DIM_SHIPMENT = CLEAN + ("SELECT DISTINCT shipment_id, vessel_name, carrier, origin_port, "
                        "destination_port, voyage_no FROM cs")
DIM_TERMINAL = CLEAN + "SELECT DISTINCT terminal_id FROM cm"
CONTAINERS_PER_TERMINAL = CLEAN + (
    "SELECT terminal_id, count(*) AS container_count FROM fact GROUP BY terminal_id")
AVG_DWELL_BY_CARRIER = CLEAN + (
    "SELECT carrier, avg(CAST(dwell_hours AS DOUBLE)) AS avg_dwell_hours FROM fact GROUP BY carrier")
CLEARANCE_STATUS_COUNTS = CLEAN + (
    "SELECT clearance_status, count(*) AS total_containers FROM fact GROUP BY clearance_status")
PORT_PAIR_VOLUME = CLEAN + """
SELECT origin_port, destination_port, count(*) AS fact_rows,
       count(DISTINCT container_id) AS containers,
       CAST(sum(weight_kg) AS DECIMAL(38,0)) AS total_weight_kg
FROM fact GROUP BY origin_port, destination_port"""

DAILY_CONTAINER_THROUGHPUT = CLEAN + f"""
SELECT terminal_id, CAST(arrival_time AS DATE) AS event_date, count(*) AS container_count
FROM cm WHERE arrival_time >= {LOOKBACK} GROUP BY 1, 2"""

SHIPMENT_ARRIVAL_DELAY = CLEAN + (
    "SELECT shipment_id, carrier, planned_eta, actual_eta, delay_minutes, on_time FROM delay")

SHIPMENT_ON_TIME_PERFORMANCE = CLEAN + f"""
SELECT CAST(actual_eta AS DATE) AS shipment_date, count(*) AS total_shipments,
       count(CASE WHEN actual_eta <= planned_eta THEN 1 END) AS on_time_shipments,
       count(CASE WHEN actual_eta > planned_eta THEN 1 END) AS delayed_shipments,
       CAST(((20000 * count(CASE WHEN actual_eta <= planned_eta THEN 1 END) + count(*))
             // (2 * count(*))) / 100 AS DECIMAL(5,2)) AS on_time_percentage
FROM delay WHERE actual_eta >= {LOOKBACK} GROUP BY 1"""

CUSTOMS_CLEARANCE_LAG = CLEAN + (
    "SELECT container_id, clearance_status, clearance_time, arrival_time, clearance_hours, "
    "delayed FROM lag")

CUSTOMS_CLEARANCE_METRICS = CLEAN + f"""
SELECT CAST(clearance_time AS DATE) AS clearance_date, count(*) AS total_containers,
       CASE WHEN count(clearance_hours) > 0
            THEN {_round2('sum(clearance_hours)', 'count(clearance_hours)')} END
         AS avg_clearance_hours,
       count(CASE WHEN clearance_hours > 24 THEN 1 END) AS delayed_containers
FROM lag WHERE clearance_time >= {LOOKBACK} GROUP BY 1"""

THROUGHPUT_ROLLING_7DAY = CLEAN + """,
daily AS (SELECT terminal_id, CAST(arrival_time AS DATE) AS d, count(*) AS c FROM cm GROUP BY 1, 2),
b AS (SELECT terminal_id, min(d) AS lo, max(d) AS hi FROM daily GROUP BY 1),
grid AS (SELECT terminal_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b)
SELECT g.terminal_id, g.d AS event_date, coalesce(x.c, 0) AS day_count,
       CAST(sum(coalesce(x.c, 0)) OVER w AS BIGINT) AS rolling_7d,
       CAST(sum(coalesce(x.c, 0)) OVER w AS DOUBLE) / 7 AS rolling_mean_7d
FROM grid g LEFT JOIN daily x ON g.terminal_id IS NOT DISTINCT FROM x.terminal_id AND g.d = x.d
WINDOW w AS (PARTITION BY g.terminal_id ORDER BY g.d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

TERMINAL_DAILY_RANK = CLEAN + """,
daily AS (SELECT CAST(arrival_time AS DATE) AS event_date, terminal_id, count(*) AS arrivals
          FROM cm WHERE terminal_id IS NOT NULL GROUP BY 1, 2)
SELECT event_date, terminal_id, arrivals,
       CAST(rank() OVER (PARTITION BY event_date ORDER BY arrivals DESC) AS INTEGER) AS day_rank,
       CAST(arrivals AS DOUBLE) / sum(arrivals) OVER (PARTITION BY event_date) AS day_share
FROM daily"""

THROUGHPUT_ROLLUP = CLEAN + """
SELECT CASE grouping(terminal_id, month) WHEN 0 THEN 'detail' WHEN 1 THEN 'terminal'
            ELSE 'total' END AS level,
       terminal_id, month, count(*) AS arrivals, CAST(sum(weight_kg) AS DECIMAL(38,0)) AS weight_kg
FROM (SELECT *, CAST(date_trunc('month', arrival_time) AS DATE) AS month FROM cm) t
GROUP BY ROLLUP (terminal_id, month)"""

TERMINAL_PEAK_HOURS = CLEAN + """,
h AS (SELECT terminal_id, CAST(hour(arrival_time) AS INTEGER) AS hour_of_day, count(*) AS arrivals
      FROM cm GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY terminal_id ORDER BY arrivals DESC) AS INTEGER)
                AS peak_rank,
             CAST(arrivals AS DOUBLE) / sum(arrivals) OVER (PARTITION BY terminal_id) AS share
      FROM h)
SELECT terminal_id, hour_of_day, arrivals, peak_rank, share FROM r WHERE peak_rank <= 3"""

CRANE_PRODUCTIVITY_DAILY = CLEAN + """
SELECT terminal_id, crane_id, CAST(arrival_time AS DATE) AS move_date, count(*) AS moves,
       count(DISTINCT container_id) AS containers,
       CAST(sum(weight_kg) AS DECIMAL(38,0)) AS total_weight_kg
FROM cm WHERE crane_id IS NOT NULL GROUP BY 1, 2, 3"""

GATE_DAILY_TRAFFIC = CLEAN + """,
e AS (SELECT terminal_id, gate_id, CAST(arrival_time AS DATE) AS d, 1 AS i, 0 AS o FROM cm
      UNION ALL
      SELECT terminal_id, gate_id, CAST(departure_time AS DATE), 0, 1 FROM cm)
SELECT terminal_id, gate_id, d AS traffic_date, CAST(sum(i) AS BIGINT) AS arrivals,
       CAST(sum(o) AS BIGINT) AS departures, CAST(sum(i) - sum(o) AS BIGINT) AS net
FROM e GROUP BY 1, 2, 3"""

_AT = "TIMESTAMP '2025-10-15 12:00:00'"
YARD_INVENTORY_AT = CLEAN + f""",
y AS (SELECT * FROM cm WHERE arrival_time <= {_AT} AND {_AT} < departure_time),
g AS (SELECT terminal_id, container_id, max(arrival_time) AS arrived, count(*) AS movements
      FROM y GROUP BY 1, 2),
d AS (SELECT g.terminal_id, g.container_id, max(y.departure_time) AS due_out
      FROM g JOIN y ON g.terminal_id IS NOT DISTINCT FROM y.terminal_id
                   AND g.container_id = y.container_id AND y.arrival_time = g.arrived
      GROUP BY 1, 2)
SELECT g.terminal_id, g.container_id, g.arrived, d.due_out,
       CAST(floor((epoch({_AT}) - epoch(g.arrived)) / 3600) AS BIGINT) AS hours_on_terminal,
       g.movements
FROM g JOIN d ON g.terminal_id IS NOT DISTINCT FROM d.terminal_id AND g.container_id = d.container_id"""

YARD_OCCUPANCY_HOURLY = CLEAN + """,
hrs AS (SELECT unnest(generate_series(TIMESTAMP '2025-08-01 00:00:00',
                                      TIMESTAMP '2025-10-31 23:00:00', INTERVAL 1 HOUR)) AS h),
terms AS (SELECT DISTINCT terminal_id FROM cm),
grid AS (SELECT terminal_id, h FROM terms CROSS JOIN hrs),
occ AS (SELECT g.terminal_id, g.h, count(m.arrival_time) AS occupancy
        FROM grid g LEFT JOIN cm m
          ON g.terminal_id IS NOT DISTINCT FROM m.terminal_id
         AND m.arrival_time <= g.h AND g.h < m.departure_time
        GROUP BY 1, 2),
arr AS (SELECT terminal_id, date_trunc('hour', arrival_time) AS h, count(*) AS n FROM cm GROUP BY 1, 2)
SELECT o.terminal_id, o.h AS hour_start, o.occupancy, coalesce(a.n, 0) AS arrivals_in_hour
FROM occ o LEFT JOIN arr a ON o.terminal_id IS NOT DISTINCT FROM a.terminal_id AND o.h = a.h"""

_VISITS = """,
v AS (SELECT DISTINCT container_id, shipment_id, terminal_id, arrival_time, departure_time, status,
             gate_id, crane_id, weight_kg, dwell_hours FROM cm),
vh AS (SELECT *, row_number() OVER w AS visit_no, lag(departure_time) OVER w AS prev_departure
       FROM v
       WINDOW w AS (PARTITION BY container_id ORDER BY arrival_time ASC NULLS FIRST,
                    departure_time ASC NULLS FIRST, terminal_id ASC NULLS FIRST,
                    shipment_id ASC NULLS FIRST, status ASC NULLS FIRST, gate_id ASC NULLS FIRST,
                    crane_id ASC NULLS FIRST, weight_kg ASC NULLS FIRST, dwell_hours ASC NULLS FIRST)),
visits AS (SELECT container_id, CAST(visit_no AS INTEGER) AS visit_no, terminal_id, shipment_id,
                  arrival_time, departure_time, prev_departure,
                  CAST(trunc((epoch(arrival_time) - epoch(prev_departure)) / 3600) AS BIGINT) AS gap_hours,
                  dwell_hours
           FROM vh)
"""

CONTAINER_VISIT_HISTORY = CLEAN + _VISITS + """
SELECT container_id, visit_no, terminal_id, shipment_id, arrival_time, departure_time,
       prev_departure, gap_hours FROM visits"""

CONTAINER_TURNAROUND = CLEAN + _VISITS + """
SELECT container_id, count(*) AS visits, CAST(sum(dwell_hours) AS BIGINT) AS total_dwell_hours,
       min(arrival_time) AS first_arrival, max(departure_time) AS last_departure,
       avg(CAST(gap_hours AS DOUBLE)) AS mean_gap_hours
FROM visits GROUP BY 1"""

CUSTOMS_LATEST_STATUS = CLEAN + """,
r AS (SELECT container_id, clearance_time, upper(clearance_status) AS s,
             CASE upper(clearance_status) WHEN 'HOLD' THEN 3 WHEN 'SCAN_REQUIRED' THEN 2 ELSE 1 END AS p
      FROM cc),
x AS (SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY clearance_time DESC, p DESC) AS rn
      FROM r),
g AS (SELECT container_id, count(*) AS decisions, bool_or(s = 'HOLD') AS ever_held FROM r GROUP BY 1)
SELECT x.container_id, x.s AS latest_status, x.clearance_time AS latest_time, g.decisions, g.ever_held
FROM x JOIN g ON x.container_id = g.container_id WHERE x.rn = 1"""

CUSTOMS_HOLD_TO_RELEASE = CLEAN + """,
h AS (SELECT container_id, min(clearance_time) AS first_hold FROM cc
      WHERE upper(clearance_status) = 'HOLD' GROUP BY 1),
r AS (SELECT h.container_id, h.first_hold, min(c.clearance_time) AS released
      FROM h LEFT JOIN cc c ON c.container_id = h.container_id
                           AND upper(c.clearance_status) = 'CLEARED'
                           AND c.clearance_time > h.first_hold
      GROUP BY 1, 2)
SELECT container_id, first_hold, released,
       CAST(floor((epoch(released) - epoch(first_hold)) / 3600) AS BIGINT) AS hold_hours,
       released IS NULL AS still_held
FROM r"""

CONTAINERS_WITHOUT_CLEARANCE = CLEAN + """
SELECT DISTINCT container_id, terminal_id, shipment_id, arrival_time, departure_time FROM cm m
WHERE NOT EXISTS (SELECT 1 FROM cc c WHERE c.container_id = m.container_id
                  AND c.clearance_time >= m.arrival_time)"""

ORPHAN_CUSTOMS_ROWS = CLEAN + """
SELECT container_id, clearance_status, clearance_time, officer_id FROM cc c
WHERE NOT EXISTS (SELECT 1 FROM cm m WHERE m.container_id = c.container_id)"""

ORPHAN_MOVEMENTS = CLEAN + """
SELECT shipment_id, count(*) AS movements, count(DISTINCT container_id) AS containers,
       min(arrival_time) AS first_arrival
FROM cm m WHERE NOT EXISTS (SELECT 1 FROM cs s WHERE s.shipment_id = m.shipment_id)
GROUP BY 1"""

TOP_TARIFF_CODES = CLEAN + """,
t AS (SELECT tariff_code, count(*) AS decisions,
             count(CASE WHEN upper(clearance_status) = 'HOLD' THEN 1 END) AS holds
      FROM cc WHERE tariff_code IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY decisions DESC) AS INTEGER) AS rank FROM t)
SELECT tariff_code, decisions, rank, CAST(holds AS DOUBLE) / decisions AS hold_share
FROM r WHERE rank <= 20"""

CARRIER_DELAY_STATS = CLEAN + """
SELECT carrier, CAST(date_trunc('month', actual_eta) AS DATE) AS arrival_month,
       count(*) AS shipments,
       CAST(count(CASE WHEN on_time THEN 1 END) AS DOUBLE) / count(*) AS on_time_share,
       avg(CAST(delay_minutes AS DOUBLE)) AS mean_delay_minutes,
       max(delay_minutes) AS max_delay_minutes
FROM delay GROUP BY 1, 2"""

SHIPMENT_LATEST_REVISION = CLEAN + """,
x AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC,
             vessel_name DESC NULLS LAST, carrier DESC NULLS LAST, origin_port DESC NULLS LAST,
             destination_port DESC NULLS LAST, eta DESC NULLS LAST, etd DESC NULLS LAST,
             voyage_no DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY shipment_id) AS revision_count,
             max(landed_at) OVER (PARTITION BY shipment_id) AS last_landed_at
      FROM cs)
SELECT shipment_id, vessel_name, carrier, origin_port, destination_port, eta, etd, voyage_no,
       revision_count, last_landed_at FROM x WHERE rn = 1"""

SHIPMENT_SCHEDULE_CHANGES = CLEAN + """,
f AS (SELECT shipment_id, eta, row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at, eta) AS rn
      FROM cs),
l AS (SELECT shipment_id, eta,
             row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, eta DESC) AS rn
      FROM cs),
d AS (SELECT shipment_id, count(DISTINCT eta) AS n FROM cs GROUP BY 1 HAVING count(DISTINCT eta) >= 2)
SELECT d.shipment_id, f.eta AS first_eta, l.eta AS last_eta,
       CAST(trunc((epoch(l.eta) - epoch(f.eta)) / 60) AS BIGINT) AS shift_minutes, d.n AS distinct_etas
FROM d JOIN f ON f.shipment_id = d.shipment_id AND f.rn = 1
       JOIN l ON l.shipment_id = d.shipment_id AND l.rn = 1"""


def _row_text(cols: str) -> str:
    return "concat_ws(chr(31), " + ", ".join(
        f"coalesce({c.strip()}, '\\N')" for c in cols.split(",")) + ")"


_RAW = (("movements", "movement_feed", "container_id, shipment_id, terminal_id, arrival_time, "
         "departure_time, status, gate_id, crane_id, weight"),
        ("shipments", "shipment_feed", "shipment_id, vessel_name, carrier, origin_port, "
         "destination_port, eta, etd, voyage_no"),
        ("customs", "customs_feed", "container_id, import_export, clearance_status, "
         "clearance_time, officer_id, tariff_code"))

DUPLICATE_FEED_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, file_name, {cols.split(',')[0]} AS first_key, "
    f"{_row_text(cols)} AS row_text, count(*) AS copies FROM {table} "
    f"GROUP BY file_name, {cols} HAVING count(*) > 1"
    for feed, table, cols in _RAW)

RESENT_FILE_DETECTION = "WITH f AS (" + "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, file_name, min(landed_at) AS landed_at, count(*) AS row_count, "
    f"string_agg({_row_text(cols)}, chr(30) ORDER BY {_row_text(cols)}) AS content "
    f"FROM {table} GROUP BY file_name"
    for feed, table, cols in _RAW) + """),
r AS (SELECT *, first_value(file_name) OVER w AS original_file, row_number() OVER w AS rn
      FROM f WINDOW w AS (PARTITION BY feed, content ORDER BY landed_at, file_name))
SELECT feed, file_name, original_file, row_count FROM r WHERE rn > 1"""

_ROUTED_ALL = f"""
rt AS (SELECT 'movements' AS feed, file_name, landed_at, error_reason FROM ({ROUTED_MOVEMENTS}) a
       UNION ALL
       SELECT 'shipments', file_name, landed_at, error_reason FROM ({ROUTED_SHIPMENTS}) b
       UNION ALL
       SELECT 'customs', file_name, landed_at, error_reason FROM ({ROUTED_CUSTOMS}) c)"""

FILE_QUALITY_REPORT = "WITH " + _ROUTED_ALL + """,
p AS (SELECT feed, file_name, error_reason, count(*) AS n, min(landed_at) AS l FROM rt GROUP BY 1, 2, 3),
t AS (SELECT feed, file_name, error_reason,
             row_number() OVER (PARTITION BY feed, file_name ORDER BY n DESC, error_reason) AS rn
      FROM p WHERE error_reason IS NOT NULL),
a AS (SELECT feed, file_name, min(l) AS landed_at, sum(n) AS total_rows,
             sum(CASE WHEN error_reason IS NULL THEN n ELSE 0 END) AS clean_rows,
             sum(CASE WHEN error_reason IS NOT NULL THEN n ELSE 0 END) AS error_rows
      FROM p GROUP BY 1, 2)
SELECT a.feed, a.file_name, a.landed_at, CAST(a.total_rows AS BIGINT) AS total_rows,
       CAST(a.clean_rows AS BIGINT) AS clean_rows, CAST(a.error_rows AS BIGINT) AS error_rows,
       t.error_reason AS top_reason
FROM a LEFT JOIN t ON a.feed = t.feed AND a.file_name = t.file_name AND t.rn = 1"""

VALIDATION_ERROR_SUMMARY = "WITH " + _ROUTED_ALL + """,
r AS (SELECT feed, CAST(landed_at AS DATE) AS landing_date, error_reason FROM rt),
t AS (SELECT feed, landing_date, count(*) AS total FROM r GROUP BY 1, 2),
e AS (SELECT feed, landing_date, error_reason, count(*) AS n FROM r
      WHERE error_reason IS NOT NULL GROUP BY 1, 2, 3)
SELECT e.feed, e.landing_date, e.error_reason, e.n AS error_rows, t.total AS total_rows,
       CAST(e.n AS DOUBLE) / t.total AS error_share
FROM e JOIN t ON e.feed = t.feed AND e.landing_date = t.landing_date"""

LATE_LANDED_ROWS = f"""
WITH t AS (SELECT terminal_id, CAST(arrival_time AS DATE) AS arrival_date,
                  coalesce(departure_time, arrival_time) AS e, landed_at
           FROM ({TYPED_MOVEMENTS}) x WHERE coalesce(departure_time, arrival_time) IS NOT NULL),
g AS (SELECT terminal_id, arrival_date,
             count(CASE WHEN landed_at > e + INTERVAL 48 HOUR THEN 1 END) AS late_rows,
             CAST(max(CASE WHEN landed_at > e + INTERVAL 48 HOUR
                           THEN floor((epoch(landed_at) - epoch(e)) / 3600) END) AS BIGINT)
               AS max_lag_hours,
             count(*) AS total_rows
      FROM t GROUP BY 1, 2)
SELECT * FROM g WHERE late_rows > 0"""

LATE_DATA_REFRESH = CLEAN + """,
l AS (SELECT terminal_id, CAST(arrival_time AS DATE) AS arrival_date, arrival_time, landed_at
      FROM cm WHERE landed_at >= CAST(CAST(arrival_time AS DATE) + 1 AS TIMESTAMP))
SELECT terminal_id, arrival_date, count(*) AS late_rows,
       count(CASE WHEN arrival_time >= CAST(CAST(landed_at AS DATE) - 1 AS TIMESTAMP) THEN 1 END)
         AS counted_rows,
       count(*) - count(CASE WHEN arrival_time >= CAST(CAST(landed_at AS DATE) - 1 AS TIMESTAMP)
                             THEN 1 END) AS frozen_rows
FROM l GROUP BY 1, 2"""

THROUGHPUT_RECONCILIATION = CLEAN + """,
s AS (SELECT terminal_id, event_date, sum(container_count) AS sc FROM throughput_daily GROUP BY 1, 2),
r AS (SELECT terminal_id, CAST(arrival_time AS DATE) AS event_date, count(*) AS rc FROM cm GROUP BY 1, 2),
j AS (SELECT CASE WHEN s.event_date IS NOT NULL THEN s.terminal_id ELSE r.terminal_id END AS terminal_id,
             coalesce(s.event_date, r.event_date) AS event_date,
             CAST(coalesce(s.sc, 0) AS BIGINT) AS stored_count, CAST(coalesce(r.rc, 0) AS BIGINT) AS recount
      FROM s FULL OUTER JOIN r ON s.terminal_id IS NOT DISTINCT FROM r.terminal_id
                              AND s.event_date = r.event_date)
SELECT terminal_id, event_date, stored_count, recount, recount - stored_count AS difference
FROM j WHERE recount <> stored_count"""

PORT_NETWORK_REACHABILITY = CLEAN.replace("WITH\n", "WITH RECURSIVE\n", 1) + """,
legs AS (SELECT DISTINCT origin_port AS src, destination_port AS dst FROM cs
         WHERE origin_port IS NOT NULL AND destination_port IS NOT NULL),
np AS (SELECT count(*) AS n FROM (SELECT src FROM legs UNION SELECT dst FROM legs) p),
walk(from_port, to_port, hops) AS (
  SELECT src, dst, 1 FROM legs
  UNION
  SELECT w.from_port, l.dst, w.hops + 1 FROM walk w JOIN legs l ON w.to_port = l.src
  WHERE w.hops < (SELECT n FROM np)),
best AS (SELECT from_port, to_port, CAST(min(hops) AS INTEGER) AS hops FROM walk
         WHERE from_port <> to_port GROUP BY 1, 2),
via AS (SELECT src, count(*) AS via_count FROM legs GROUP BY 1)
SELECT b.from_port, b.to_port, b.hops, v.via_count FROM best b JOIN via v ON b.from_port = v.src"""

TERMINAL_THROUGHPUT_ALL_DAYS = CLEAN + """
SELECT terminal_id, CAST(arrival_time AS DATE) AS event_date, count(*) AS container_count
FROM cm GROUP BY 1, 2"""

CLEARANCE_SLA_ALERTS = CLEAN + """
SELECT container_id, clearance_status, clearance_time, arrival_time, clearance_hours
FROM lag WHERE delayed"""

# Landing files: fields are taken left to right as a quoted field (doubled
# quotes inside) or any run of non-commas, each followed by a comma.
_LINES = r"""
lines AS (SELECT file_name, landed_at, line_no, line, regexp_replace(line, '\r$', '') AS t
          FROM landing_lines),
recs AS (SELECT file_name, landed_at, line_no,
                regexp_extract_all(t || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fs
         FROM lines WHERE line_no > 1 AND t <> '')"""


def _field(i: int) -> str:
    f = f"fs[{i}]"
    unq = (f"(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
           f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END)")
    return f"(CASE WHEN {unq} IN ('NULL', 'null', '') THEN NULL ELSE {unq} END)"


def _load_ctes(prefix: str, pattern: str, table: str, cols: str) -> str:
    names = [c.strip() for c in cols.split(",")]
    fields = ", ".join(f"{_field(i + 1)} AS {c}" for i, c in enumerate(names))
    return f"""
{prefix}_mine AS (SELECT * FROM recs WHERE regexp_full_match(file_name, '{pattern}')
           AND file_name NOT IN (SELECT file_name FROM {table})),
{prefix}_bad AS (SELECT DISTINCT file_name FROM {prefix}_mine WHERE len(fs) <> {len(names)}),
{prefix}_loaded AS (SELECT {fields}, file_name, landed_at FROM {prefix}_mine
           WHERE file_name NOT IN (SELECT file_name FROM {prefix}_bad))"""


_M_LOAD = _load_ctes("m", r"container_movement.*\.csv", "movement_feed", _RAW[0][2])
_S_LOAD = _load_ctes("s", r"shipment_details.*\.csv", "shipment_feed", _RAW[1][2])
_C_LOAD = _load_ctes("c", r".*customs_data.*\.csv", "customs_feed", _RAW[2][2])

LOAD_MOVEMENT_FILES = f"WITH {_LINES},{_M_LOAD}\nSELECT * FROM m_loaded"
LOAD_SHIPMENT_FILES = f"WITH {_LINES},{_S_LOAD}\nSELECT * FROM s_loaded"
LOAD_CUSTOMS_FILES = f"WITH {_LINES},{_C_LOAD}\nSELECT * FROM c_loaded"


LANDING_FILE_INVENTORY = f"""WITH {_LINES},
files AS (SELECT file_name, min(landed_at) AS landed_at, count(*) AS line_count,
                 count(CASE WHEN line_no > 1 AND t <> '' THEN 1 END) AS record_count,
                 CAST(sum(strlen(line)) AS BIGINT) AS text_bytes
          FROM lines GROUP BY 1),
tagged AS (SELECT *, CASE WHEN regexp_full_match(file_name, 'container_movement.*\\.csv') THEN 'movements'
                          WHEN regexp_full_match(file_name, 'shipment_details.*\\.csv') THEN 'shipments'
                          WHEN regexp_full_match(file_name, '.*customs_data.*\\.csv') THEN 'customs'
                     END AS feed FROM files),
widths AS (SELECT * FROM (VALUES ('movements', 9), ('shipments', 8), ('customs', 6)) w(feed, width)),
bad AS (SELECT DISTINCT r.file_name FROM recs r JOIN tagged g ON r.file_name = g.file_name
        JOIN widths w ON g.feed = w.feed WHERE len(r.fs) <> w.width),
loaded AS (SELECT DISTINCT 'movements' AS feed, file_name FROM movement_feed
           UNION SELECT DISTINCT 'shipments', file_name FROM shipment_feed
           UNION SELECT DISTINCT 'customs', file_name FROM customs_feed)
SELECT g.file_name, g.landed_at, g.feed, g.line_count, g.record_count, g.text_bytes,
       CASE WHEN g.feed IS NULL THEN 'ignored'
            WHEN EXISTS (SELECT 1 FROM loaded l WHERE l.feed = g.feed AND l.file_name = g.file_name)
              THEN 'already_loaded'
            WHEN g.file_name IN (SELECT file_name FROM bad) THEN 'malformed'
            ELSE 'new' END AS state
FROM tagged g"""

_THROUGHPUT_SRC = f"""SELECT terminal_id, CAST(arrival_time AS DATE) AS event_date, count(*) AS container_count
    FROM cm WHERE arrival_time >= {LOOKBACK} GROUP BY 1, 2"""
_ON_TIME_SRC = f"""SELECT CAST(actual_eta AS DATE) AS shipment_date, count(*) AS total_shipments,
           count(CASE WHEN actual_eta <= planned_eta THEN 1 END) AS on_time_shipments,
           count(CASE WHEN actual_eta > planned_eta THEN 1 END) AS delayed_shipments,
           CAST(((20000 * count(CASE WHEN actual_eta <= planned_eta THEN 1 END) + count(*))
                 // (2 * count(*))) / 100 AS DECIMAL(5,2)) AS on_time_percentage
    FROM delay WHERE actual_eta >= {LOOKBACK} GROUP BY 1"""
_CLEARANCE_SRC = f"""SELECT CAST(clearance_time AS DATE) AS clearance_date, count(*) AS total_containers,
           CASE WHEN count(clearance_hours) > 0
                THEN {_round2('sum(clearance_hours)', 'count(clearance_hours)')} END
             AS avg_clearance_hours,
           count(CASE WHEN clearance_hours > 24 THEN 1 END) AS delayed_containers
    FROM lag WHERE clearance_time >= {LOOKBACK} GROUP BY 1"""


def _upsert(table: str, src: str, keys: list[str], values: list[str]) -> str:
    match = " AND ".join(f"t.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
    upd = ", ".join([f"t.{k}" for k in keys]
                    + [f"CASE WHEN s.{keys[-1]} IS NOT NULL THEN s.{v} ELSE t.{v} END AS {v}"
                       for v in values]
                    + [f"CASE WHEN s.{keys[-1]} IS NOT NULL THEN {NOW} ELSE t.last_updated_ts END "
                       "AS last_updated_ts"])
    cols = ", ".join(keys + values)
    return CLEAN + f""", src AS ({src})
SELECT {upd} FROM {table} t LEFT JOIN src s ON {match}
UNION ALL
SELECT {cols}, {NOW} FROM src s
WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})"""


REFRESH_DAILY_THROUGHPUT = _upsert("throughput_daily", _THROUGHPUT_SRC,
                                   ["terminal_id", "event_date"], ["container_count"])
REFRESH_ON_TIME_PERFORMANCE = _upsert(
    "on_time_daily", _ON_TIME_SRC, ["shipment_date"],
    ["total_shipments", "on_time_shipments", "delayed_shipments", "on_time_percentage"])
REFRESH_CLEARANCE_METRICS = _upsert(
    "clearance_daily", _CLEARANCE_SRC, ["clearance_date"],
    ["total_containers", "avg_clearance_hours", "delayed_containers"])

BACKFILL_DAILY_THROUGHPUT = CLEAN + f"""
SELECT terminal_id, CAST(arrival_time AS DATE) AS event_date, count(*) AS container_count,
       {NOW} AS last_updated_ts
FROM cm GROUP BY 1, 2"""

BUILD_STAR_SCHEMA = CLEAN + "SELECT * FROM fact"

CARRIER_DWELL_MONTHLY = CLEAN + """,
lines_of AS (SELECT shipment_id, min(nullif(upper(trim(carrier)), '')) AS carrier FROM cs GROUP BY 1)
SELECT l.carrier, CAST(date_trunc('month', m.arrival_time) AS DATE) AS month, count(*) AS moves,
       avg(CAST(m.dwell_hours AS DOUBLE)) AS mean_dwell_hours, max(m.dwell_hours) AS max_dwell_hours
FROM cm m LEFT JOIN lines_of l ON m.shipment_id = l.shipment_id GROUP BY 1, 2"""

TRUCK_GATE_TURNS = CLEAN + """
SELECT terminal_id, gate_id, CAST(hour(arrival_time) AS INTEGER) AS hour_of_day, count(*) AS visits,
       avg(CAST(dwell_hours AS DOUBLE)) AS mean_dwell_hours
FROM cm WHERE crane_id IS NULL GROUP BY 1, 2, 3"""


def _touched(table: str, src: str, keys: list[str]) -> str:
    match = " AND ".join(f"t.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
    return f"""(SELECT count(*) FROM {table} t WHERE EXISTS (SELECT 1 FROM {src} s WHERE {match}))
  + (SELECT count(*) FROM {src} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match}))"""


# One incremental run: stored raw rows plus the rows the loads append are all
# typed and split; the KPIs are refreshed from every clean row.
_CLEAN_ALL = (CLEAN[len("WITH\n"):]
              .replace("FROM movement_feed", "FROM movement_all")
              .replace("FROM shipment_feed", "FROM shipment_all")
              .replace("FROM customs_feed", "FROM customs_all"))
_ROUTED_COUNTS = {
    name: f"(SELECT count(*) FROM ({routed.replace(f'FROM {table}', f'FROM {table[:-5]}_all')}) r "
          f"WHERE route = '{route}')"
    for name, routed, table, route in (
        ("clean_movements", ROUTED_MOVEMENTS, "movement_feed", "clean"),
        ("error_movements", ROUTED_MOVEMENTS, "movement_feed", "error"),
        ("clean_shipments", ROUTED_SHIPMENTS, "shipment_feed", "clean"),
        ("error_shipments", ROUTED_SHIPMENTS, "shipment_feed", "error"),
        ("clean_customs", ROUTED_CUSTOMS, "customs_feed", "clean"),
        ("error_customs", ROUTED_CUSTOMS, "customs_feed", "error"))}
_TARGET_ROWS = [
    ("movement_feed", "(SELECT count(*) FROM m_loaded)"),
    ("shipment_feed", "(SELECT count(*) FROM s_loaded)"),
    ("customs_feed", "(SELECT count(*) FROM c_loaded)"),
    ("typed_movements", "(SELECT count(*) FROM movement_all)"),
    ("typed_shipments", "(SELECT count(*) FROM shipment_all)"),
    ("typed_customs", "(SELECT count(*) FROM customs_all)"),
    *[(k, v) for k, v in _ROUTED_COUNTS.items() if k.startswith("clean")],
    *[(k, v) for k, v in _ROUTED_COUNTS.items() if k.startswith("error")],
    ("throughput_daily", _touched("throughput_daily", "src_t", ["terminal_id", "event_date"])),
    ("on_time_daily", _touched("on_time_daily", "src_o", ["shipment_date"])),
    ("clearance_daily", _touched("clearance_daily", "src_c", ["clearance_date"])),
]
RUN_ONCE = f"""WITH {_LINES},{_M_LOAD},{_S_LOAD},{_C_LOAD},
movement_all AS (SELECT * FROM movement_feed UNION ALL BY NAME SELECT * FROM m_loaded),
shipment_all AS (SELECT * FROM shipment_feed UNION ALL BY NAME SELECT * FROM s_loaded),
customs_all AS (SELECT * FROM customs_feed UNION ALL BY NAME SELECT * FROM c_loaded),
{_CLEAN_ALL},
src_t AS ({_THROUGHPUT_SRC}),
src_o AS ({_ON_TIME_SRC}),
src_c AS ({_CLEARANCE_SRC})
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, CAST({q} AS BIGINT) AS rows_written" for t, q in _TARGET_ROWS)

# Rows per table after every table was rebuilt from the whole raw history.
REPROCESS_HISTORY = "\nUNION ALL\n".join(
    f"SELECT '{target}' AS target, count(*) AS row_count FROM ({statement}) t" for target, statement in (
        ("typed_movements", TYPE_MOVEMENTS), ("typed_shipments", TYPE_SHIPMENTS), ("typed_customs", TYPE_CUSTOMS),
        ("clean_movements", CLEAN + "SELECT * FROM cm"), ("clean_shipments", CLEAN + "SELECT * FROM cs"),
        ("clean_customs", CLEAN + "SELECT * FROM cc"),
        ("error_movements", f"SELECT * FROM ({SPLIT_MOVEMENTS}) s WHERE route = 'error'"),
        ("error_shipments", f"SELECT * FROM ({SPLIT_SHIPMENTS}) s WHERE route = 'error'"),
        ("error_customs", f"SELECT * FROM ({SPLIT_CUSTOMS}) s WHERE route = 'error'"),
        ("dim_container", DIM_CONTAINER), ("dim_shipment", DIM_SHIPMENT), ("dim_terminal", DIM_TERMINAL),
        ("fact_container_movement", CLEAN + "SELECT * FROM fact"),
        ("throughput_daily", CLEAN + "SELECT DISTINCT terminal_id, CAST(arrival_time AS DATE) FROM cm"),
        ("on_time_daily", CLEAN + "SELECT DISTINCT CAST(actual_eta AS DATE) FROM delay"),
        ("clearance_daily", CLEAN + "SELECT DISTINCT CAST(clearance_time AS DATE) FROM cc")))
