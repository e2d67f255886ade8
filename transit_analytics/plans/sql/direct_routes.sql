WITH sreq AS (SELECT DISTINCT seq, regexp_replace(from_stop, '^\s+|\s+$', '', 'g') AS f, regexp_replace(to_stop, '^\s+|\s+$', '', 'g') AS t FROM search_log WHERE length(regexp_replace(from_stop, '^\s+|\s+$', '', 'g')) > 0 AND length(regexp_replace(to_stop, '^\s+|\s+$', '', 'g')) > 0),
direct AS (SELECT DISTINCT q.seq, fm.route_no FROM sreq q JOIN (SELECT f, s.route_no, min(s.stop_index) AS lo FROM (SELECT DISTINCT f FROM sreq) x JOIN bus_stops s ON s.stop_name ILIKE '%' || x.f || '%' GROUP BY f, s.route_no) fm ON fm.f = q.f JOIN (SELECT t, s.route_no, max(s.stop_index) AS hi FROM (SELECT DISTINCT t FROM sreq) y JOIN bus_stops s ON s.stop_name ILIKE '%' || y.t || '%' GROUP BY t, s.route_no) tm ON tm.t = q.t AND tm.route_no = fm.route_no WHERE fm.lo < tm.hi)
SELECT seq, route_no FROM direct
