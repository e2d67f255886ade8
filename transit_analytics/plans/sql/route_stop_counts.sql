SELECT r.route_no, coalesce(c.n, 5) AS n, c.n IS NOT NULL AS has_stops FROM (SELECT DISTINCT route_no FROM routes WHERE route_no IS NOT NULL) r LEFT JOIN (SELECT route_no, count(DISTINCT id) AS n FROM bus_stops GROUP BY route_no) c USING (route_no)
