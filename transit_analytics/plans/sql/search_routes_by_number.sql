WITH q AS (SELECT DISTINCT seq, regexp_replace(route_text, '^\s+|\s+$', '', 'g') AS text FROM search_log WHERE route_text IS NOT NULL),
m AS (SELECT DISTINCT q.seq, r.route_no FROM q JOIN (SELECT DISTINCT route_no FROM routes WHERE route_no IS NOT NULL) r ON r.route_no ILIKE '%' || q.text || '%' WHERE length(q.text) > 0)
SELECT seq, route_no, rank FROM (SELECT *, CAST(row_number() OVER (PARTITION BY seq ORDER BY route_no) AS INTEGER) AS rank FROM m) WHERE rank <= 20
