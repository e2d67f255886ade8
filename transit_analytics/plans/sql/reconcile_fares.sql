WITH route_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _v FROM routes WHERE route_no IS NOT NULL) WHERE _v = 1),
due AS (SELECT route_no, floor(distance_km::DOUBLE * CASE bus_type WHEN 'city_ordinary' THEN 1.8 WHEN 'metro_express' THEN 2.5 WHEN 'metro_luxury' THEN 3.5 ELSE 2 END + 0.5) + CASE WHEN ac THEN 20 ELSE 10 END AS fare_due FROM route_row),
t AS (SELECT DISTINCT ticket_id, registration, service_date, fare FROM tickets)
SELECT route_no, service_date, count(*) AS tickets, coalesce(sum(fare), 0) AS revenue, sum(fare_due) AS due, count(*) FILTER (fare < fare_due) AS underpaid,
count(*) FILTER (fare > fare_due) AS overpaid, count(*) FILTER (fare IS NULL) AS unpriced
FROM t JOIN buses USING (registration) JOIN due USING (route_no) GROUP BY ALL
