WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1),
b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses),
w AS (SELECT * FROM (VALUES (60), (180)) AS v(win)),
rel AS (SELECT b.*, w.win FROM b, w WHERE coalesce(status IN ('delayed', 'breakdown'), false) OR coalesce(380 <= arr AND dep <= 380 + w.win, false)),
fb AS (SELECT * EXCLUDE (_k) FROM (SELECT b.*, w.win, row_number() OVER (PARTITION BY w.win, route_no ORDER BY dep, registration) AS _k FROM b, w WHERE dep > 380) x WHERE _k <= 2 AND NOT EXISTS (SELECT 1 FROM rel WHERE rel.route_no = x.route_no AND rel.win = x.win)),
shown AS (SELECT *, false AS fallback FROM rel UNION ALL SELECT *, true AS fallback FROM fb),
req AS (SELECT DISTINCT seq, coalesce(regexp_replace(route_text, '^\s+|\s+$', '', 'g'), '') AS rt, coalesce(regexp_replace(from_stop, '^\s+|\s+$', '', 'g'), '') AS f, coalesce(regexp_replace(to_stop, '^\s+|\s+$', '', 'g'), '') AS t FROM search_log),
modes AS (SELECT *, CASE WHEN rt <> '' THEN 'number' WHEN f <> '' AND t <> '' THEN 'stops' ELSE 'all' END AS mode, CASE WHEN f <> '' AND t <> '' THEN 180 ELSE 60 END AS win FROM req),
m AS (SELECT min(seq) AS seq, mode, win, rt, CASE WHEN mode = 'stops' THEN f ELSE '' END AS f, CASE WHEN mode = 'stops' THEN t ELSE '' END AS t FROM modes GROUP BY ALL),
sreq AS (SELECT seq, f, t FROM m WHERE mode = 'stops'),
num AS (SELECT seq, route_no FROM (SELECT m.seq, r.route_no, row_number() OVER (PARTITION BY m.seq ORDER BY r.route_no) AS rk FROM m JOIN (SELECT DISTINCT route_no FROM routes WHERE route_no IS NOT NULL) r ON r.route_no ILIKE '%' || m.rt || '%' WHERE m.mode = 'number')),
direct AS (SELECT DISTINCT q.seq, fm.route_no FROM sreq q JOIN (SELECT f, s.route_no, min(s.stop_index) AS lo FROM (SELECT DISTINCT f FROM sreq) x JOIN bus_stops s ON s.stop_name ILIKE '%' || x.f || '%' GROUP BY f, s.route_no) fm ON fm.f = q.f JOIN (SELECT t, s.route_no, max(s.stop_index) AS hi FROM (SELECT DISTINCT t FROM sreq) y JOIN bus_stops s ON s.stop_name ILIKE '%' || y.t || '%' GROUP BY t, s.route_no) tm ON tm.t = q.t AND tm.route_no = fm.route_no WHERE fm.lo < tm.hi),
endp AS (SELECT DISTINCT q.seq, r.route_no FROM sreq q JOIN routes r ON r.route_no IS NOT NULL AND ((contains(lower(regexp_replace(r.from_stop, '^\s+|\s+$', '', 'g')), lower(q.f)) AND contains(lower(regexp_replace(r.to_stop, '^\s+|\s+$', '', 'g')), lower(q.t))) OR (contains(lower(regexp_replace(r.from_stop, '^\s+|\s+$', '', 'g')), lower(q.t)) AND contains(lower(regexp_replace(r.to_stop, '^\s+|\s+$', '', 'g')), lower(q.f))))),
stp AS (SELECT seq, route_no FROM direct UNION SELECT seq, route_no FROM endp),
allr AS (SELECT m.seq, l.route_no FROM m, (SELECT route_no FROM (SELECT DISTINCT route_no FROM routes WHERE route_no IS NOT NULL)) l WHERE m.mode = 'all'),
matched AS (SELECT x.seq, x.route_no, m.mode, m.win FROM (SELECT * FROM num UNION ALL SELECT * FROM stp WHERE route_no IN (SELECT route_no FROM routes) UNION ALL SELECT * FROM allr) x JOIN m USING (seq)),
rb AS (SELECT s.*, r.bus_type, r.capacity, r.from_stop AS r_from, r.to_stop AS r_to, row_number() OVER (PARTITION BY s.route_no, s.win ORDER BY (CASE WHEN coalesce(dep <= 380 AND 380 <= arr, false) THEN 1 WHEN coalesce(dep > 380, false) THEN 2 WHEN coalesce(status = 'running', false) THEN 3 ELSE 4 END), s.dep ASC NULLS LAST, s.registration) = 1 AS is_primary, (CASE WHEN dep IS NULL OR arr IS NULL THEN NULL WHEN (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false)) THEN 'Trip completed' WHEN coalesce(dep <= 380 AND 380 <= arr, false) THEN 'En Route' WHEN status = 'delayed' THEN printf('Delayed %d min', coalesce(delay_mins, 0)) WHEN dep - 380 <= 0 THEN 'En Route' WHEN dep - 380 < 60 THEN printf('%d min', dep - 380) ELSE printf('%dh %dm', (dep - 380) // 60, (dep - 380) % 60) END) AS departs_in, (CASE WHEN capacity <> 0 THEN CAST(CASE WHEN floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) > 100 THEN 100 ELSE floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) END AS INTEGER) END) AS pct FROM shown s JOIN route_row r ON r.route_no = s.route_no)
SELECT m.seq AS search, m.mode, m.win AS window, m.route_no, rb.bus_type, rb.r_from AS from_stop, rb.r_to AS to_stop, rb.registration, rb.departure_time, rb.arrival_time, rb.status, rb.fallback, rb.is_primary, CASE WHEN rb.departs_in IS NULL THEN NULL WHEN (coalesce(380 > rb.arr, false) AND NOT coalesce(rb.status IN ('delayed', 'breakdown'), false)) THEN 'COMPLETED' WHEN rb.status IN ('running', 'delayed', 'breakdown') THEN upper(rb.status) ELSE rb.departs_in END AS badge, rb.departs_in, rb.pct, CASE WHEN rb.pct >= 85 THEN 'Almost Full' WHEN rb.pct >= 60 THEN 'Filling Up' WHEN rb.pct = 0 THEN 'Empty' WHEN rb.pct IS NOT NULL THEN 'Available' END AS band FROM matched m JOIN rb ON rb.route_no = m.route_no AND rb.win = m.win
