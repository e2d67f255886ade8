WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1)
SELECT b.registration, (CASE WHEN b.departure_time IS NULL OR b.departure_time = '' THEN '--' WHEN regexp_full_match(regexp_replace(split_part(b.departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(b.departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('%d:%02d %s', CASE WHEN CAST(regexp_replace(split_part(b.departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) % 12 = 0 THEN 12 ELSE CAST(regexp_replace(split_part(b.departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) % 12 END, CAST(regexp_replace(split_part(b.departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS BIGINT), CASE WHEN CAST(regexp_replace(split_part(b.departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) < 12 THEN 'AM' ELSE 'PM' END) END) AS dep12, (CASE WHEN r.duration_mins < 60 THEN printf('%d min', r.duration_mins) WHEN r.duration_mins % 60 = 0 THEN printf('%dh', r.duration_mins // 60) ELSE printf('%dh %dmin', r.duration_mins // 60, r.duration_mins % 60) END) AS duration_text, CASE r.bus_type WHEN 'city_ordinary' THEN 'City Ordinary' WHEN 'metro_express' THEN 'Metro Express' WHEN 'metro_luxury' THEN 'Metro Luxury' ELSE r.bus_type END AS class_label, left(split_part(r.from_stop, ',', 1), 14) AS from_short, left(split_part(r.to_stop, ',', 1), 14) AS to_short FROM buses b JOIN route_row r USING (route_no)
