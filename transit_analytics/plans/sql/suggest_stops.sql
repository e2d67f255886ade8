WITH t AS (SELECT DISTINCT regexp_replace(from_stop, '^\s+|\s+$', '', 'g') AS term FROM search_log),
m AS (SELECT t.term, s.* FROM t JOIN bus_stops s ON s.stop_name ILIKE '%' || t.term || '%' WHERE length(t.term) >= 2),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY route_no, stop_index, id) AS rn FROM m) WHERE rn <= 6),
g AS (SELECT term, stop_name, min(rn) AS first_rn, arg_max(city, rn) AS city FROM f GROUP BY term, stop_name)
SELECT term, stop_name, city, CAST(row_number() OVER (PARTITION BY term ORDER BY first_rn) AS INTEGER) AS rank FROM g
