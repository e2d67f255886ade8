WITH req AS (SELECT DISTINCT seq, coalesce(regexp_replace(route_text, '^\s+|\s+$', '', 'g'), '') AS rt, coalesce(regexp_replace(from_stop, '^\s+|\s+$', '', 'g'), '') AS f, coalesce(regexp_replace(to_stop, '^\s+|\s+$', '', 'g'), '') AS t FROM search_log)
SELECT seq, min(seq) OVER (PARTITION BY CASE WHEN rt <> '' THEN 'n' || rt WHEN f <> '' AND t <> '' THEN 's' || f || chr(1) || t ELSE 'a' END, f <> '' AND t <> '') AS search FROM req
