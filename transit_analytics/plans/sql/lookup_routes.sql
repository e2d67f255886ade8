WITH req AS (SELECT DISTINCT seq, route_text FROM search_log WHERE route_text IS NOT NULL)
SELECT DISTINCT r.seq, o.route_no, o.from_stop, o.to_stop FROM req r JOIN routes o ON o.route_no = r.route_text
