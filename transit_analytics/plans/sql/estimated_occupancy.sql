WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1),
b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses),
e AS (SELECT b.*, r.capacity, (CASE WHEN status = 'depot' THEN 0 WHEN status = 'breakdown' OR seats_occupied > 0 THEN (CASE WHEN capacity <> 0 THEN CAST(CASE WHEN floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) > 100 THEN 100 ELSE floor(seats_occupied::DOUBLE / capacity * 100 + 0.5) END AS INTEGER) END) WHEN arr <= dep OR 380 < dep OR 380 >= arr THEN 0 ELSE CAST(CASE WHEN floor(((CASE WHEN 380 // 60 BETWEEN 6 AND 9 OR 380 // 60 BETWEEN 17 AND 20 THEN 0.55 ELSE 0.20 END) + sin((380 - dep)::DOUBLE / (arr - dep) * pi()) * 0.35) * 100 + 0.5) > 100 THEN 100 ELSE floor(((CASE WHEN 380 // 60 BETWEEN 6 AND 9 OR 380 // 60 BETWEEN 17 AND 20 THEN 0.55 ELSE 0.20 END) + sin((380 - dep)::DOUBLE / (arr - dep) * pi()) * 0.35) * 100 + 0.5) END AS INTEGER) END) AS pct FROM b JOIN route_row r USING (route_no))
SELECT registration, pct, CAST(capacity - floor(pct / 100.0 * capacity + 0.5) AS INTEGER) AS seats_left, CASE WHEN seats_occupied <> 0 THEN 'ticket' ELSE 'estimate' END AS source, CASE WHEN pct >= 85 THEN 'almost full' WHEN pct >= 60 THEN 'filling up' ELSE 'comfortable' END AS advice FROM e
