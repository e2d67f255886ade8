WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1),
t AS (SELECT DISTINCT ticket_id, registration, service_date, board_index, alight_index FROM tickets WHERE board_index < alight_index),
m AS (SELECT registration, service_date, board_index AS stop_index, 1 AS b, 0 AS a FROM t UNION ALL SELECT registration, service_date, alight_index, 0, 1 FROM t),
s AS (SELECT registration, service_date, stop_index, sum(b) AS boarded, sum(a) AS alighted FROM m GROUP BY ALL),
o AS (SELECT *, sum(boarded - alighted) OVER (PARTITION BY registration, service_date ORDER BY stop_index) AS on_board FROM s)
SELECT o.*, CASE WHEN r.capacity <> 0 THEN CAST(least(100, floor(on_board::DOUBLE / r.capacity * 100 + 0.5)) AS INTEGER) END AS pct
FROM o LEFT JOIN buses b USING (registration) LEFT JOIN route_row r ON r.route_no = b.route_no
