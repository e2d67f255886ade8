WITH known AS (SELECT DISTINCT route_no FROM routes WHERE route_no IS NOT NULL),
planned AS (SELECT route_no, registration AS slot_id, departure_time, arrival_time, 'Daily' AS days FROM (SELECT *, row_number() OVER (PARTITION BY route_no, departure_time ORDER BY registration) AS _r FROM buses) WHERE _r = 1 AND route_no IN (SELECT route_no FROM known)),
unplanned AS (SELECT route_no, id AS slot_id, departure_time, arrival_time, 'not_planned' AS days FROM timetable WHERE route_no IN (SELECT route_no FROM known) AND route_no NOT IN (SELECT route_no FROM buses)),
slots AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM (SELECT * FROM planned UNION ALL SELECT * FROM unplanned))
SELECT route_no, slot_id, departure_time, arrival_time, days FROM slots
