WITH terms AS (SELECT DISTINCT regexp_replace(from_stop, '^\s+|\s+$', '', 'g') AS term FROM search_log UNION SELECT DISTINCT regexp_replace(to_stop, '^\s+|\s+$', '', 'g') FROM search_log),
terms2 AS (SELECT term FROM terms WHERE length(term) > 0),
sm AS (SELECT DISTINCT t.term, s.route_no, s.stop_index, s.stop_name FROM terms2 t JOIN bus_stops s ON s.stop_name ILIKE '%' || t.term || '%')
SELECT term, route_no, stop_index, stop_name FROM sm
