WITH req AS (SELECT DISTINCT seq, route_text FROM search_log WHERE route_text IS NOT NULL)
SELECT DISTINCT q.seq, r.route_no FROM req q JOIN routes r ON contains(lower(r.route_no), lower(q.route_text)) OR contains(lower(r.from_stop), lower(q.route_text)) OR contains(lower(r.to_stop), lower(q.route_text)) WHERE r.route_no IS NOT NULL
