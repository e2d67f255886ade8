WITH s AS (SELECT DISTINCT seq, user_id, regexp_replace(from_stop, '^\s+|\s+$', '', 'g') AS f, regexp_replace(to_stop, '^\s+|\s+$', '', 'g') AS t, searched_at FROM search_log),
p AS (SELECT user_id, f, t, max((searched_at, seq)) AS used FROM s WHERE length(f) > 0 AND length(t) > 0 GROUP BY user_id, f, t)
SELECT user_id, rank, f AS from_stop, t AS to_stop FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY used DESC) AS INTEGER) AS rank FROM p) WHERE rank <= 3
