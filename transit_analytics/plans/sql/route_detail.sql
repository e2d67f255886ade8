WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1),
b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses),
sc AS (SELECT route_no, count(*) AS n, max(stop_index) AS last_index FROM bus_stops GROUP BY route_no),
ch AS (SELECT route_no, registration, tier FROM (SELECT route_no, registration, (CASE WHEN coalesce(dep <= 380 AND 380 <= arr, false) THEN 1 WHEN coalesce(dep > 380, false) THEN 2 WHEN NOT (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false)) THEN 3 ELSE 4 END) AS tier, row_number() OVER (PARTITION BY route_no ORDER BY (CASE WHEN coalesce(dep <= 380 AND 380 <= arr, false) THEN 1 WHEN coalesce(dep > 380, false) THEN 2 WHEN NOT (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false)) THEN 3 ELSE 4 END), dep ASC NULLS LAST, registration) AS _r FROM b) WHERE _r = 1),
tb AS (SELECT b.*, ch.tier, b.dep + coalesce(b.delay_mins, 0) AS d, b.arr + coalesce(b.delay_mins, 0) AS a, coalesce(sc.n, 5) AS n, rr.capacity FROM b JOIN ch USING (route_no, registration) LEFT JOIN sc USING (route_no) JOIN route_row rr USING (route_no)),
tp AS (SELECT route_no, registration, tier, dep, arr, d, a, (CASE WHEN dep IS NULL OR arr IS NULL THEN NULL WHEN 380 > arr AND NOT coalesce(status IN ('delayed', 'breakdown'), false) THEN n + 1 WHEN status = 'depot' OR n <= 1 THEN 1 WHEN 380 < d THEN 1 WHEN 380 >= a THEN n ELSE (SELECT max(k) FROM generate_series(1, n) AS g(k) WHERE (CASE WHEN n <= 1 OR k = 1 THEN d WHEN k >= n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (n - 1) * (k - 1) + 0.5) AS INTEGER) END) <= 380) END) AS pos, (CASE WHEN status = 'depot' THEN 0 WHEN status = 'breakdown' OR seats_occupied > 0 THEN (CASE WHEN capacity <> 0 THEN CAST(CASE WHEN floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) > 100 THEN 100 ELSE floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) END AS INTEGER) END) WHEN arr <= dep OR 380 < dep OR 380 >= arr THEN 0 ELSE CAST(CASE WHEN floor(((CASE WHEN 380 // 60 BETWEEN 6 AND 9 OR 380 // 60 BETWEEN 17 AND 20 THEN 0.55 ELSE 0.20 END) + sin((380 - dep)::DOUBLE / (arr - dep) * pi()) * 0.35) * 100 + 0.5) > 100 THEN 100 ELSE floor(((CASE WHEN 380 // 60 BETWEEN 6 AND 9 OR 380 // 60 BETWEEN 17 AND 20 THEN 0.55 ELSE 0.20 END) + sin((380 - dep)::DOUBLE / (arr - dep) * pi()) * 0.35) * 100 + 0.5) END AS INTEGER) END) AS pct, CASE WHEN dep IS NULL OR arr IS NULL THEN NULL WHEN coalesce(dep <= 380 AND 380 <= arr, false) THEN 'running' WHEN 380 > arr THEN 'completed' WHEN 380 < dep THEN 'upcoming' END AS phase, CASE WHEN seats_occupied <> 0 THEN 'ticket' ELSE 'estimate' END AS source FROM tb),
fl AS (SELECT route_no, count(*) AS fleet_total, count(*) - count(*) FILTER (WHERE (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false))) AS fleet_active, count(*) FILTER (WHERE (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false))) AS fleet_completed FROM b GROUP BY route_no),
x AS (SELECT r.route_no, r.capacity, CAST(floor(CAST(r.distance_km AS DOUBLE) * CASE r.bus_type WHEN 'city_ordinary' THEN 1.8 WHEN 'metro_express' THEN 2.5 WHEN 'metro_luxury' THEN 3.5 ELSE 2.0 END::DOUBLE + 0.5) AS INTEGER) + CASE WHEN r.ac THEN 20 ELSE 10 END AS fare, tp.registration, tp.tier, tp.phase, coalesce(tp.pos, 1) AS position, coalesce(sc.n, 5) AS n, sc.last_index, tp.dep, tp.d, tp.a, CASE WHEN tp.registration IS NULL THEN 0 ELSE tp.pct END AS pct, tp.source, fl.fleet_total, fl.fleet_active, fl.fleet_completed FROM route_row r LEFT JOIN tp USING (route_no) LEFT JOIN fl USING (route_no) LEFT JOIN sc USING (route_no)),
y AS (SELECT x.*, s.id AS stop_id, s.stop_index, s.stop_name, CASE WHEN x.registration IS NOT NULL AND s.id IS NOT NULL THEN (CASE WHEN x.n <= 1 OR s.stop_index = 1 THEN d WHEN s.stop_index >= x.n THEN a ELSE d + CAST(floor((a - d)::DOUBLE / (x.n - 1) * (s.stop_index - 1) + 0.5) AS INTEGER) END) END AS minute FROM x LEFT JOIN bus_stops s ON s.route_no = x.route_no)
SELECT route_no, registration, tier, phase, position, n, stop_id, stop_index, stop_name, minute, CASE WHEN stop_id IS NULL THEN NULL WHEN registration IS NULL THEN '--:--' WHEN n <= 1 THEN (CASE WHEN dep IS NOT NULL THEN printf('%02d:%02d', ((dep % 1440) + 1440) % 1440 // 60, ((dep % 1440) + 1440) % 1440 % 60) END) ELSE (CASE WHEN minute IS NOT NULL THEN printf('%02d:%02d', ((minute % 1440) + 1440) % 1440 // 60, ((minute % 1440) + 1440) % 1440 % 60) END) END AS time_text, CASE WHEN stop_id IS NULL THEN NULL WHEN stop_index < position THEN 'passed' WHEN stop_index = position THEN 'current' ELSE 'upcoming' END AS state, stop_index = last_index AS is_last, pct, CAST(capacity - floor(pct / 100.0 * capacity + 0.5) AS INTEGER) AS seats_left, source, CASE WHEN registration IS NULL THEN NULL WHEN pct >= 85 THEN 'almost full' WHEN pct >= 60 THEN 'filling up' ELSE 'comfortable' END AS advice, fare, fleet_total, fleet_active, fleet_completed FROM y
