WITH b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses),
bd AS (SELECT *, dep + coalesce(delay_mins, 0) AS d, arr + coalesce(delay_mins, 0) AS a FROM b),
sc AS (SELECT route_no, count(*) AS n, max(stop_index) AS last_index FROM bus_stops GROUP BY route_no)
SELECT bd.registration, s.id AS stop_id, s.stop_index, CASE WHEN d IS NOT NULL AND a IS NOT NULL THEN (CASE WHEN sc.n <= 1 OR s.stop_index = 1 THEN d WHEN s.stop_index >= sc.n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (sc.n - 1) * (s.stop_index - 1) + 0.5) AS INTEGER) END) END AS minute, CASE WHEN d IS NULL OR a IS NULL THEN NULL WHEN sc.n <= 1 THEN (CASE WHEN dep IS NOT NULL THEN printf('%02d:%02d', ((dep % 1440) + 1440) % 1440 // 60, ((dep % 1440) + 1440) % 1440 % 60) END) ELSE (CASE WHEN (CASE WHEN d IS NOT NULL AND a IS NOT NULL THEN (CASE WHEN sc.n <= 1 OR s.stop_index = 1 THEN d WHEN s.stop_index >= sc.n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (sc.n - 1) * (s.stop_index - 1) + 0.5) AS INTEGER) END) END) IS NOT NULL THEN printf('%02d:%02d', (((CASE WHEN d IS NOT NULL AND a IS NOT NULL THEN (CASE WHEN sc.n <= 1 OR s.stop_index = 1 THEN d WHEN s.stop_index >= sc.n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (sc.n - 1) * (s.stop_index - 1) + 0.5) AS INTEGER) END) END) % 1440) + 1440) % 1440 // 60, (((CASE WHEN d IS NOT NULL AND a IS NOT NULL THEN (CASE WHEN sc.n <= 1 OR s.stop_index = 1 THEN d WHEN s.stop_index >= sc.n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (sc.n - 1) * (s.stop_index - 1) + 0.5) AS INTEGER) END) END) % 1440) + 1440) % 1440 % 60) END) END AS time_text FROM bd JOIN sc USING (route_no) JOIN bus_stops s ON s.route_no = bd.route_no
