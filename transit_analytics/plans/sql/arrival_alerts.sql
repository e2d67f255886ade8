WITH n AS (SELECT route_no, count(*) AS n FROM bus_stops GROUP BY 1),
b AS (SELECT route_no, registration, status, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) + coalesce(delay_mins, 0) AS d, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) + coalesce(delay_mins, 0) AS a FROM buses),
s AS (SELECT DISTINCT route_no, stop_index AS i FROM bus_stops),
m AS (SELECT s.route_no, i, registration, status, CASE WHEN n <= 1 OR i = 1 THEN d WHEN i >= n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (n - 1)::DOUBLE * (i - 1)::DOUBLE + 0.5) AS INTEGER) END AS minute FROM s JOIN n USING (route_no) JOIN b USING (route_no)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no, i ORDER BY minute, registration) AS k FROM m WHERE minute >= 385) WHERE k = 1),
t AS (SELECT DISTINCT * FROM ui_text WHERE text <> '')
SELECT user_id, registration, minute, minute - 5 AS alert_minute, coalesce(o.text, e.text, 'status.' || f.status) AS status_label
FROM riders r JOIN f ON f.route_no = r.route_no AND f.i = r.stop_index LEFT JOIN t o ON o.lang = r.lang AND o.key = 'status.' || f.status
LEFT JOIN t e ON e.lang = 'en' AND e.key = 'status.' || f.status WHERE r.notifications
