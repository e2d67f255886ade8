WITH t AS (SELECT DISTINCT ticket_id, registration, sold_at FROM tickets),
s AS (SELECT b.route_no, sum(pow(0.5, (epoch_us((SELECT max(sold_at) FROM t)) - epoch_us(sold_at)) / (7 * 86400e6))) AS score
      FROM t JOIN buses b USING (registration) WHERE b.route_no IN (SELECT route_no FROM routes) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY score DESC, route_no) AS rank, route_no, score FROM s ORDER BY rank LIMIT 8
