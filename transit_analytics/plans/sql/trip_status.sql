WITH b AS (SELECT *, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS dep, (CASE WHEN arrival_time IS NULL OR arrival_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(arrival_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(arrival_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) AS arr FROM buses),
t AS (SELECT registration, status, dep, arr, (CASE WHEN dep IS NULL OR arr IS NULL THEN NULL WHEN (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false)) THEN 'Trip completed' WHEN coalesce(dep <= 380 AND 380 <= arr, false) THEN 'En Route' WHEN status = 'delayed' THEN printf('Delayed %d min', coalesce(delay_mins, 0)) WHEN dep - 380 <= 0 THEN 'En Route' WHEN dep - 380 < 60 THEN printf('%d min', dep - 380) ELSE printf('%dh %dm', (dep - 380) // 60, (dep - 380) % 60) END) AS departs_in FROM b)
SELECT registration, departs_in, CASE WHEN departs_in IS NULL THEN NULL WHEN (coalesce(380 > arr, false) AND NOT coalesce(status IN ('delayed', 'breakdown'), false)) THEN 'COMPLETED' WHEN status IN ('running', 'delayed', 'breakdown') THEN upper(status) ELSE departs_in END AS badge FROM t
