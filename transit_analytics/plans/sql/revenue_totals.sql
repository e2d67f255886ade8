WITH r AS (SELECT route_no, bus_type FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id) AS v FROM routes) WHERE v = 1),
s AS (SELECT coalesce(r.bus_type, 'unknown') AS bus_type, coalesce(r.route_no, 'unknown') AS route_no, service_date, coalesce(fare, 0) AS fare
      FROM (SELECT DISTINCT ticket_id, registration, service_date, fare FROM tickets) LEFT JOIN buses b USING (registration) LEFT JOIN r ON r.route_no = b.route_no)
SELECT CASE WHEN grouping(route_no) = 0 THEN 'route' WHEN grouping(bus_type) = 0 THEN 'class' ELSE 'network' END AS level, bus_type, route_no, service_date,
       count(*) AS tickets, CAST(sum(fare) AS DECIMAL(20, 2)) AS revenue
FROM s GROUP BY GROUPING SETS ((bus_type, route_no, service_date), (bus_type, route_no), (bus_type, service_date), (bus_type), (service_date), ()) HAVING count(*) > 0
