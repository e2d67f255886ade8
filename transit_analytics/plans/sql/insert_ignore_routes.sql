SELECT id, route_no, duration_mins, created_at FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _r FROM routes WHERE route_no IS NOT NULL) WHERE _r = 1
