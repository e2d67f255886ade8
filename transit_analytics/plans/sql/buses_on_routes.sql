WITH req AS (SELECT DISTINCT seq, route_text FROM search_log WHERE route_text IS NOT NULL)
SELECT r.seq, b.registration FROM req r JOIN buses b ON b.route_no = r.route_text
