WITH q AS (SELECT DISTINCT regexp_replace(from_stop, '^\s+|\s+$', '', 'g') AS from_stop, regexp_replace(to_stop, '^\s+|\s+$', '', 'g') AS to_stop FROM search_log),
s AS (SELECT DISTINCT route_no, stop_index, stop_name, regexp_replace(stop_name, '^\s+|\s+$', '', 'g') AS shown, lower(regexp_replace(stop_name, '^\s+|\s+$', '', 'g')) AS place
      FROM bus_stops WHERE stop_name IS NOT NULL AND route_no IN (SELECT route_no FROM routes)),
m AS (SELECT DISTINCT t, route_no, stop_index FROM (SELECT from_stop AS t FROM q UNION SELECT to_stop FROM q) JOIN s ON s.stop_name ILIKE '%' || t || '%' WHERE t <> ''),
one AS (SELECT q.from_stop, q.to_stop, min((b.stop_index - a.stop_index, a.route_no)) AS j
        FROM q JOIN m a ON a.t = q.from_stop JOIN m b ON b.t = q.to_stop AND b.route_no = a.route_no AND b.stop_index > a.stop_index GROUP BY ALL),
o AS (SELECT m.t, s.place, m.route_no, min(s.stop_index - m.stop_index) AS gap FROM m JOIN s ON s.route_no = m.route_no AND s.stop_index > m.stop_index GROUP BY ALL),
i AS (SELECT m.t, s.place, m.route_no, min(m.stop_index - s.stop_index) AS gap FROM m JOIN s ON s.route_no = m.route_no AND s.stop_index < m.stop_index GROUP BY ALL),
two AS (SELECT q.from_stop, q.to_stop, min((o.gap + i.gap, o.route_no, o.place, i.route_no)) AS j
        FROM q ANTI JOIN one USING (from_stop, to_stop) JOIN o ON o.t = q.from_stop JOIN i ON i.t = q.to_stop AND i.place = o.place AND i.route_no <> o.route_no GROUP BY ALL)
SELECT from_stop, to_stop, 1 AS rides, j[1] AS length, j[2] AS first_route, NULL AS change_stop, NULL AS second_route FROM one
UNION ALL
SELECT from_stop, to_stop, 2, j[1], j[2], (SELECT min(shown) FROM s WHERE s.place = two.j[3]), j[4] FROM two
