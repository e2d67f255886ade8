WITH known AS (SELECT DISTINCT route_no FROM routes WHERE route_no IS NOT NULL),
planned AS (SELECT route_no, registration AS slot_id, departure_time, arrival_time, 'Daily' AS days FROM (SELECT *, row_number() OVER (PARTITION BY route_no, departure_time ORDER BY registration) AS _r FROM buses) WHERE _r = 1 AND route_no IN (SELECT route_no FROM known)),
unplanned AS (SELECT route_no, id AS slot_id, departure_time, arrival_time, 'not_planned' AS days FROM timetable WHERE route_no IN (SELECT route_no FROM known) AND route_no NOT IN (SELECT route_no FROM buses)),
slots AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM (SELECT * FROM planned UNION ALL SELECT * FROM unplanned)),
route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1),
st AS (SELECT *, dep - 380 AS diff, CASE WHEN days = 'not_planned' THEN 'not_planned' WHEN coalesce(dep <= 380 AND 380 <= arr, false) THEN 'running' WHEN dep - 380 BETWEEN 0 AND 90 THEN 'soon' WHEN dep < 380 - 5 THEN 'departed' ELSE 'scheduled' END AS state FROM slots),
nx AS (SELECT route_no, slot_id AS next_id FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY dep, arr ASC NULLS LAST, slot_id) AS _r FROM slots WHERE dep >= 380) WHERE _r = 1),
dv AS (SELECT slot_id FROM (SELECT *, (coalesce(dep < 380 - 5, false) AND NOT coalesce(dep <= 380 AND 380 <= arr, false)) AS gone, lag((coalesce(dep < 380 - 5, false) AND NOT coalesce(dep <= 380 AND 380 <= arr, false)), 1, false) OVER (PARTITION BY route_no ORDER BY dep ASC NULLS LAST, arr ASC NULLS LAST, slot_id) AS prev_gone FROM slots WHERE days <> 'not_planned') WHERE NOT gone AND prev_gone)
SELECT st.route_no, st.slot_id, st.departure_time, st.arrival_time, st.days, st.state, CASE WHEN state = 'not_planned' THEN '—' WHEN state = 'running' THEN 'Running' WHEN state = 'departed' THEN 'Completed' WHEN diff IS NULL THEN NULL WHEN diff < 60 THEN printf('%dm', diff) ELSE printf('%dh %dm', diff // 60, diff % 60) END AS text, coalesce(st.slot_id = nx.next_id, false) AS is_next, st.slot_id IN (SELECT slot_id FROM dv) AS divider, CASE WHEN diff < 0 THEN 'Departed' WHEN diff = 0 THEN 'Now' WHEN diff < 60 THEN printf('%d min', diff) WHEN diff IS NOT NULL THEN printf('%dh %dm', diff // 60, diff % 60) END AS countdown, (CASE WHEN st.departure_time IS NULL OR st.departure_time = '' THEN '--' WHEN regexp_full_match(regexp_replace(split_part(st.departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(st.departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('%d:%02d %s', CASE WHEN CAST(regexp_replace(split_part(st.departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) % 12 = 0 THEN 12 ELSE CAST(regexp_replace(split_part(st.departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) % 12 END, CAST(regexp_replace(split_part(st.departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS BIGINT), CASE WHEN CAST(regexp_replace(split_part(st.departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) < 12 THEN 'AM' ELSE 'PM' END) END) AS dep12, (CASE WHEN st.arrival_time IS NULL OR st.arrival_time = '' THEN '--' WHEN regexp_full_match(regexp_replace(split_part(st.arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(st.arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('%d:%02d %s', CASE WHEN CAST(regexp_replace(split_part(st.arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) % 12 = 0 THEN 12 ELSE CAST(regexp_replace(split_part(st.arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) % 12 END, CAST(regexp_replace(split_part(st.arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS BIGINT), CASE WHEN CAST(regexp_replace(split_part(st.arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) < 12 THEN 'AM' ELSE 'PM' END) END) AS arr12, CASE r.bus_type WHEN 'city_ordinary' THEN 'City Ordinary' WHEN 'metro_express' THEN 'Metro Express' WHEN 'metro_luxury' THEN 'Metro Luxury' ELSE r.bus_type END AS class_label, left(split_part(r.from_stop, ',', 1), 14) AS from_short, left(split_part(r.to_stop, ',', 1), 14) AS to_short FROM st LEFT JOIN nx ON nx.route_no = st.route_no LEFT JOIN route_row r ON r.route_no = st.route_no
