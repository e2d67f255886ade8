WITH RECURSIVE d AS (SELECT route_no, arg_min(duration_mins, (created_at IS NULL, coalesce(created_at, TIMESTAMP '2000-01-01'), id)) AS duration FROM routes GROUP BY ALL),
n AS (SELECT route_no, count(*) AS n FROM bus_stops GROUP BY ALL),
p AS (SELECT DISTINCT route_no, stop_index AS i, lower(regexp_replace(stop_name, '^\s+|\s+$', '', 'g')) AS stop,
             CASE WHEN n <= 1 OR stop_index = 1 THEN 0 WHEN stop_index >= n THEN duration
                  ELSE floor(duration::DOUBLE / (n - 1) * (stop_index - 1) + 0.5)::INT END AS m
      FROM bus_stops JOIN d USING (route_no) JOIN n USING (route_no) WHERE duration >= 0),
s AS (SELECT stop FROM p WHERE stop <> '' GROUP BY stop ORDER BY count(DISTINCT route_no) DESC, stop LIMIT 1),
e AS (SELECT a.stop AS a, b.stop AS b, min(b.m - a.m) AS gap FROM p a JOIN p b ON a.route_no = b.route_no AND a.i < b.i WHERE a.stop <> '' AND b.stop <> '' GROUP BY ALL),
t(stop, minutes) USING KEY (stop) AS (
  SELECT stop, 0 FROM s
  UNION
  SELECT e.b, min(t.minutes + gap)::INT FROM t JOIN e ON e.a = t.stop LEFT JOIN recurring.t r ON r.stop = e.b
  WHERE r.minutes IS NULL OR t.minutes + gap < r.minutes GROUP BY e.b)
SELECT stop, minutes FROM (SELECT DISTINCT stop FROM p WHERE stop <> '') LEFT JOIN t USING (stop)
