WITH t AS (SELECT DISTINCT ticket_id, user_id, registration, service_date, sold_at, board_index, alight_index, fare FROM tickets WHERE user_id IS NOT NULL),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_no, stop_index ORDER BY created_at ASC NULLS LAST, id) AS _v FROM bus_stops) WHERE _v = 1)
SELECT user_id, ticket_id, row_number() OVER (PARTITION BY user_id ORDER BY sold_at DESC NULLS LAST, ticket_id DESC) AS recency, service_date, b.route_no,
f.stop_name AS from_stop, g.stop_name AS to_stop, fare, count(*) OVER w AS month_trips, coalesce(sum(fare) OVER w, 0) AS month_spent
FROM t LEFT JOIN buses b USING (registration) LEFT JOIN s f ON f.route_no = b.route_no AND f.stop_index = t.board_index
LEFT JOIN s g ON g.route_no = b.route_no AND g.stop_index = t.alight_index
WINDOW w AS (PARTITION BY user_id, date_trunc('month', service_date))
