"""DuckDB SQL for the queries about visits, stays, reefer plugs and booking versions.

Like :mod:`harborlake.plans.reference_sql`, a second implementation for tests: it
compares rows pair by pair where the Spark queries aggregate and sweep.
"""

from __future__ import annotations

from harborlake.plans.reference_sql import CLEAN, M_COLS, RESENT_FILE_DETECTION, ROUTED_MOVEMENTS, _n, _ts

_SESSIONS = f""",
sessions AS (SELECT * FROM (
  SELECT {_n('container_id')} AS container_id, {_n('terminal_id')} AS terminal_id,
         {_ts('plugged_at')} AS p, {_ts('unplugged_at')} AS u FROM reefer_feed) x
  WHERE container_id IS NOT NULL AND p IS NOT NULL AND u IS NOT NULL)"""

_OUTCOMES = """,
visits AS (SELECT DISTINCT container_id, terminal_id, shipment_id, arrival_time, departure_time FROM cm),
arrivals AS (SELECT container_id, arrival_time, lead(arrival_time) OVER (
               PARTITION BY container_id ORDER BY arrival_time) AS next_arrival
             FROM (SELECT DISTINCT container_id, arrival_time FROM cm) a),
decisions AS (SELECT a.container_id, a.arrival_time, c.clearance_time, upper(c.clearance_status) AS s
              FROM arrivals a JOIN cc c ON a.container_id = c.container_id
               AND c.clearance_time >= a.arrival_time
               AND (a.next_arrival IS NULL OR c.clearance_time < a.next_arrival)),
ruled AS (SELECT container_id, arrival_time, s AS final_status, clearance_time AS decided_at, held
          FROM (SELECT *, bool_or(s = 'HOLD') OVER (PARTITION BY container_id, arrival_time) AS held,
                       row_number() OVER (PARTITION BY container_id, arrival_time
                         ORDER BY clearance_time DESC, CASE s WHEN 'HOLD' THEN 1
                           WHEN 'SCAN_REQUIRED' THEN 2 ELSE 3 END) AS rn FROM decisions) d WHERE rn = 1),
known AS (SELECT v.shipment_id, v.arrival_time, s.carrier, s.eta, row_number() OVER (
            PARTITION BY v.shipment_id, v.arrival_time
            ORDER BY s.landed_at DESC, s.eta DESC, s.carrier DESC NULLS LAST) AS rn
          FROM (SELECT DISTINCT shipment_id, arrival_time FROM visits) v
          JOIN cs s ON v.shipment_id = s.shipment_id AND s.landed_at <= v.arrival_time),
outcomes AS (SELECT v.*, k.carrier, k.eta AS planned_eta, r.final_status, r.decided_at,
                    coalesce(r.held, false) AS ever_held
             FROM visits v
             LEFT JOIN known k ON k.rn = 1 AND k.shipment_id = v.shipment_id AND k.arrival_time = v.arrival_time
             LEFT JOIN ruled r ON r.container_id = v.container_id AND r.arrival_time = v.arrival_time)"""

CONTAINER_VISIT_OUTCOMES = CLEAN + _OUTCOMES + "\nSELECT * FROM outcomes"

BOOKING_RELEASE_STATUS = CLEAN + _OUTCOMES + """,
boxes AS (SELECT shipment_id, container_id, final_status, arrival_time, row_number() OVER (
            PARTITION BY shipment_id, container_id ORDER BY arrival_time DESC) AS rn FROM outcomes)
SELECT shipment_id, count(*) AS boxes, count(*) FILTER (final_status = 'CLEARED') AS cleared_boxes,
       count(*) FILTER (final_status = 'HOLD') AS held_boxes,
       count(*) FILTER (final_status = 'SCAN_REQUIRED') AS scan_boxes,
       count(*) FILTER (final_status IS NULL) AS undecided_boxes, max(arrival_time) AS last_arrival,
       bool_and(coalesce(final_status = 'CLEARED', false)) AS all_cleared
FROM boxes WHERE rn = 1 GROUP BY 1"""

CUSTOMS_SCAN_BACKLOG = CLEAN + """,
dates AS (SELECT CAST(d AS DATE) AS backlog_date, d + INTERVAL 1 DAY AS midnight
          FROM range(TIMESTAMP '2025-08-01', TIMESTAMP '2025-11-01', INTERVAL 1 DAY) r(d)),
waiting AS (SELECT backlog_date, midnight, container_id
            FROM dates JOIN cc ON clearance_time < midnight GROUP BY 1, 2, 3
            HAVING max(clearance_time) FILTER (upper(clearance_status) = 'SCAN_REQUIRED') >= coalesce(
              max(clearance_time) FILTER (upper(clearance_status) = 'CLEARED'), TIMESTAMP '0001-01-01')),
placed AS (SELECT w.backlog_date, w.container_id, m.terminal_id, row_number() OVER (
             PARTITION BY w.backlog_date, w.container_id
             ORDER BY m.arrival_time DESC NULLS LAST, m.terminal_id NULLS LAST) AS rn
           FROM waiting w LEFT JOIN (SELECT DISTINCT container_id, arrival_time, terminal_id FROM cm) m
             ON m.container_id = w.container_id AND m.arrival_time < w.midnight)
SELECT terminal_id, backlog_date, count(*) AS waiting_boxes FROM placed WHERE rn = 1 GROUP BY 1, 2"""

SHIPMENT_DIMENSION_HISTORY = CLEAN + f""",
resent AS ({RESENT_FILE_DETECTION}),
landed AS (SELECT *, row_number() OVER (PARTITION BY shipment_id, landed_at
             ORDER BY eta DESC, etd DESC, vessel_name DESC NULLS LAST, carrier DESC NULLS LAST,
                      origin_port DESC NULLS LAST, destination_port DESC NULLS LAST,
                      voyage_no DESC NULLS LAST) AS rn
           FROM cs WHERE file_name NOT IN (SELECT file_name FROM resent WHERE feed = 'shipments')),
texts AS (SELECT *, concat_ws(chr(31), eta, etd, coalesce(vessel_name, chr(30)), coalesce(carrier, chr(30)),
                   coalesce(origin_port, chr(30)), coalesce(destination_port, chr(30)),
                   coalesce(voyage_no, chr(30))) AS version FROM landed WHERE rn = 1),
changed AS (SELECT * FROM (SELECT *, lag(version) OVER (PARTITION BY shipment_id ORDER BY landed_at) AS before
                           FROM texts) t WHERE before IS DISTINCT FROM version)
SELECT shipment_id, row_number() OVER w AS version_no, vessel_name, carrier, origin_port, destination_port,
       eta, etd, voyage_no, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       lead(landed_at) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY shipment_id ORDER BY landed_at)"""

CONTAINERS_IN_TWO_PLACES = CLEAN + """,
stays AS (SELECT DISTINCT container_id, upper(trim(terminal_id)) AS terminal, arrival_time AS a, departure_time AS d
          FROM cm WHERE terminal_id IS NOT NULL AND departure_time > arrival_time),
edges AS (SELECT container_id, a AS t FROM stays UNION SELECT container_id, d FROM stays),
parts AS (SELECT container_id, t AS s, lead(t) OVER (PARTITION BY container_id ORDER BY t) AS e FROM edges),
there AS (SELECT DISTINCT p.container_id, p.s, p.e, terminal
          FROM parts p JOIN stays x ON x.container_id = p.container_id AND x.a <= p.s AND x.d >= p.e),
clashes AS (SELECT container_id, s, e FROM there GROUP BY 1, 2, 3 HAVING count(*) > 1),
long AS (SELECT container_id, CAST(sum(epoch(e) - epoch(s)) AS BIGINT) AS conflict_seconds,
                min(s) AS first_conflict, max(e) AS last_conflict_end FROM clashes GROUP BY 1),
places AS (SELECT t.container_id, count(DISTINCT terminal) AS terminals
           FROM there t JOIN clashes c ON c.container_id = t.container_id AND c.s = t.s GROUP BY 1)
SELECT l.container_id, conflict_seconds, terminals, first_conflict, last_conflict_end
FROM long l JOIN places p ON p.container_id = l.container_id"""

REEFER_PLUG_OCCUPANCY = CLEAN + _SESSIONS + """,
hours AS (SELECT terminal_id, h FROM (SELECT DISTINCT terminal_id FROM sessions) t,
          range(TIMESTAMP '2025-08-01', TIMESTAMP '2025-11-01', INTERVAL 1 HOUR) r(h))
SELECT hours.terminal_id, h AS hour_start, count(DISTINCT s.container_id) AS boxes_on_plug
FROM hours LEFT JOIN sessions s ON s.terminal_id IS NOT DISTINCT FROM hours.terminal_id AND s.p <= h AND h < s.u
GROUP BY 1, 2"""

REEFER_POWER_GAPS = CLEAN + _SESSIONS + """,
valid AS (SELECT DISTINCT container_id, p, u FROM sessions WHERE u > p),
stays AS (SELECT row_number() OVER () AS id, * FROM (
            SELECT DISTINCT container_id, terminal_id, arrival_time AS a, departure_time AS d FROM cm
            WHERE departure_time > arrival_time AND container_id IN (SELECT container_id FROM valid)) x),
hit AS (SELECT id, greatest(p, a) AS p, least(u, d) AS u
        FROM stays s JOIN valid v ON v.container_id = s.container_id AND v.p < s.d AND v.u > s.a
        UNION ALL SELECT id, a, a FROM stays UNION ALL SELECT id, d, d FROM stays),
gaps AS (SELECT id, epoch(p) - epoch(max(u) OVER (PARTITION BY id ORDER BY p, u
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS gap FROM hit),
sums AS (SELECT id, CAST(sum(greatest(gap, 0)) AS BIGINT) AS total, CAST(max(greatest(gap, 0)) AS BIGINT) AS longest
         FROM gaps WHERE gap IS NOT NULL GROUP BY 1)
SELECT container_id, terminal_id, a AS arrival_time, d AS departure_time, total AS unpowered_seconds,
       longest AS longest_gap_seconds
FROM stays JOIN sums ON sums.id = stays.id"""

LIVE_CONTAINER_POSITIONS = f"""
SELECT container_id, terminal_id, arrival_time, departure_time, last_report,
       CASE WHEN departure_time IS NOT NULL THEN 'LEFT'
            WHEN last_report < (SELECT max(landed_at) FROM movement_feed) - INTERVAL 14 DAY THEN 'SILENT'
            ELSE 'PRESENT' END AS state
FROM (SELECT *, max(landed_at) OVER (PARTITION BY container_id) AS last_report,
             row_number() OVER (PARTITION BY container_id ORDER BY arrival_time DESC,
               departure_time DESC NULLS LAST, terminal_id DESC NULLS LAST) AS rn
      FROM ({ROUTED_MOVEMENTS}) r WHERE error_reason IS NULL OR error_reason = 'INVALID_DEPARTURE_TIME') p
WHERE rn = 1"""

_EVENT_RANK = """CASE event WHEN 'ARRIVED' THEN 1 WHEN 'PLUGGED' THEN 2 WHEN 'HOLD' THEN 3 WHEN 'SCAN_REQUIRED' THEN 4
  WHEN 'CLEARED' THEN 5 WHEN 'UNPLUGGED' THEN 6 ELSE 7 END"""

CONTAINER_TIMELINE = CLEAN + f""",
plugs AS (SELECT {_n('container_id')} AS container_id, {_n('terminal_id')} AS terminal_id,
                 {_ts('plugged_at')} AS p, {_ts('unplugged_at')} AS u FROM reefer_feed),
events AS (SELECT container_id, arrival_time AS event_time, 'ARRIVED' AS event, terminal_id, shipment_id FROM cm
           UNION SELECT container_id, departure_time, 'DEPARTED', terminal_id, shipment_id FROM cm
           UNION SELECT container_id, clearance_time, upper(clearance_status), NULL, NULL FROM cc
           UNION SELECT container_id, p, 'PLUGGED', terminal_id, NULL FROM plugs
           UNION SELECT container_id, u, 'UNPLUGGED', terminal_id, NULL FROM plugs)
SELECT container_id, row_number() OVER (PARTITION BY container_id ORDER BY event_time, {_EVENT_RANK},
         terminal_id NULLS FIRST, shipment_id NULLS FIRST) AS event_no, event_time, event, terminal_id, shipment_id
FROM events WHERE container_id IS NOT NULL AND event_time IS NOT NULL"""

VESSEL_CALLS = CLEAN + f""",
bookings AS (SELECT * FROM ({SHIPMENT_DIMENSION_HISTORY}) h WHERE is_current AND vessel_name IS NOT NULL),
moves AS (SELECT upper(replace(trim(m.terminal_id), 'ß', 'ss')) AS terminal_id,
                 upper(replace(trim(b.vessel_name), 'ß', 'ss')) AS vessel_name, b.voyage_no, m.crane_id, m.arrival_time, b.eta
          FROM (SELECT DISTINCT {M_COLS} FROM cm WHERE crane_id IS NOT NULL) m
          JOIN bookings b ON b.shipment_id = m.shipment_id WHERE m.shipment_id <> 'BKG000000000'),
paused AS (SELECT *, coalesce(arrival_time > lag(arrival_time) OVER w + INTERVAL 24 HOUR, true) AS starts FROM moves
           WINDOW w AS (PARTITION BY terminal_id, vessel_name, voyage_no ORDER BY arrival_time)),
calls AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY terminal_id, vessel_name, voyage_no
                                                   ORDER BY arrival_time) AS call_no FROM paused)
SELECT terminal_id, vessel_name, voyage_no, call_no, min(arrival_time) AS first_move, max(arrival_time) AS last_move,
       count(*) AS moves, count(DISTINCT crane_id) AS cranes, min(eta) AS planned_eta,
       CAST(trunc((epoch(min(arrival_time)) - epoch(min(eta))) / 60) AS BIGINT) AS delay_minutes
FROM calls GROUP BY 1, 2, 3, 4"""
