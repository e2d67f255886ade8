WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1),
m AS (SELECT b.registration, (CASE WHEN capacity <> 0 THEN CAST(CASE WHEN floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) > 100 THEN 100 ELSE floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) END AS INTEGER) END) AS pct FROM buses b JOIN route_row r USING (route_no))
SELECT registration, pct, CASE WHEN pct >= 85 THEN 'Almost Full' WHEN pct >= 60 THEN 'Filling Up' WHEN pct = 0 THEN 'Empty' WHEN pct IS NOT NULL THEN 'Available' END AS band FROM m
