WITH r AS (SELECT route_no, duration_mins FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id) AS v FROM routes) WHERE v = 1),
t AS (SELECT DISTINCT ticket_id, user_id, registration, sold_at, fare, sold_at + duration_mins * INTERVAL 1 MINUTE AS ends
      FROM (SELECT DISTINCT ticket_id, user_id, registration, sold_at, fare FROM tickets) JOIN buses b USING (registration) JOIN r ON r.route_no = b.route_no)
SELECT ticket_id, user_id, registration, count(*) AS breakdowns, CAST(coalesce(any_value(fare), 0) AS DECIMAL(10, 2)) AS refund
FROM t JOIN breakdown_cases c ON c.bus_registration = registration AND c.reported_at <= ends AND (c.resolved_at IS NULL OR c.resolved_at >= sold_at AND c.resolved_at >= c.reported_at)
GROUP BY ticket_id, user_id, registration
