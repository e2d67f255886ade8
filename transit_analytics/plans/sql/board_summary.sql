WITH b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses),
rel AS (SELECT * FROM b WHERE coalesce(status IN ('delayed', 'breakdown'), false) OR coalesce(380 <= arr AND dep <= 380 + 60, false)),
fb AS (SELECT * EXCLUDE (_k) FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY dep, registration) AS _k FROM b WHERE dep > 380) WHERE _k <= 2 AND route_no NOT IN (SELECT route_no FROM rel)),
shown AS (SELECT *, false AS fallback FROM rel UNION ALL SELECT *, true AS fallback FROM fb)
SELECT count(DISTINCT route_no) AS routes, count(*) AS buses, count(*) FILTER (WHERE status = 'running') AS running FROM shown WHERE route_no IN (SELECT route_no FROM routes)
