WITH t AS (SELECT id, (CASE WHEN departure_time IS NULL OR departure_time = '' THEN 0 WHEN regexp_full_match(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g'), '[0-9]+') AND regexp_full_match(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(split_part(departure_time, ':', 1), '^\s+|\s+$', '', 'g') AS INTEGER) * 60 + CAST(regexp_replace(split_part(departure_time, ':', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) - 380 AS diff FROM timetable)
SELECT id, diff, CASE WHEN diff < 0 THEN 'Departed' WHEN diff = 0 THEN 'Now' WHEN diff < 60 THEN printf('%d min', diff) ELSE printf('%dh %dm', diff // 60, diff % 60) END AS short_text, CASE WHEN diff < 0 THEN 'Departed' WHEN diff = 0 THEN 'Departing now' ELSE (CASE WHEN diff < 60 THEN printf('%d min', diff) WHEN diff % 60 = 0 THEN printf('%dh', diff // 60) ELSE printf('%dh %dmin', diff // 60, diff % 60) END) END AS long_text FROM t
