WITH b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses)
SELECT route_no, count(*) AS total, count(*) - count(*) FILTER (WHERE (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false))) AS active, count(*) FILTER (WHERE (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false))) AS completed FROM b GROUP BY route_no
