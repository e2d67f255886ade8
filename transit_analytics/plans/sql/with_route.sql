WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1)
SELECT b.registration, b.route_no, r.bus_type, r.capacity, r.from_stop, r.to_stop FROM buses b JOIN route_row r USING (route_no)
