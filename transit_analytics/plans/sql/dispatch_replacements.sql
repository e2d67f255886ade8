WITH n AS (SELECT id, incident_id, route_no, row_number() OVER (PARTITION BY route_no ORDER BY
             CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 WHEN 'low' THEN 4 ELSE 5 END, passengers_on_board DESC, id) AS priority
           FROM breakdown_cases WHERE status = 'open' AND passengers_on_board > 0),
s AS (SELECT registration, route_no, row_number() OVER (PARTITION BY route_no ORDER BY registration) AS priority FROM buses
      WHERE status = 'depot' AND registration NOT IN (SELECT bus_registration FROM breakdown_cases WHERE status <> 'resolved'))
SELECT id, incident_id, n.route_no, n.priority, registration IS NOT NULL AS sent, registration FROM n LEFT JOIN s ON s.route_no = n.route_no AND s.priority = n.priority
