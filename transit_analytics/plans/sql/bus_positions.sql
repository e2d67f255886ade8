WITH b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses),
bd AS (SELECT *, dep + coalesce(delay_mins, 0) AS d, arr + coalesce(delay_mins, 0) AS a FROM b),
sc AS (SELECT route_no, count(*) AS n, max(stop_index) AS last_index FROM bus_stops GROUP BY route_no),
x AS (SELECT bd.*, coalesce(sc.n, 5) AS n FROM bd LEFT JOIN sc USING (route_no))
SELECT registration, n, CAST((CASE WHEN dep IS NULL OR arr IS NULL THEN NULL WHEN 380 > arr AND NOT coalesce(status IN ('delayed', 'breakdown'), false) THEN n + 1 WHEN status = 'depot' OR n <= 1 THEN 1 WHEN 380 < d THEN 1 WHEN 380 >= a THEN n ELSE (SELECT max(k) FROM generate_series(1, n) AS g(k) WHERE (CASE WHEN n <= 1 OR k = 1 THEN d WHEN k >= n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (n - 1) * (k - 1) + 0.5) AS INTEGER) END) <= 380) END) AS INTEGER) AS position FROM x
