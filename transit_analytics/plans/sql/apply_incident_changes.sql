WITH v AS (SELECT DISTINCT * FROM incident_changes WHERE coalesce(severity IN ('low', 'medium', 'high', 'critical'), true) AND coalesce(status IN ('open', 'under_recovery', 'resolved'), true)),
u AS (SELECT incident_id, min(changed_at) AS first_at, arg_max(bus_registration, row(changed_at, seq)) FILTER (bus_registration IS NOT NULL) AS bus_registration, arg_max(route_no, row(changed_at, seq)) FILTER (route_no IS NOT NULL) AS route_no, arg_max(location, row(changed_at, seq)) FILTER (location IS NOT NULL) AS location, arg_max(issue_type, row(changed_at, seq)) FILTER (issue_type IS NOT NULL) AS issue_type, arg_max(severity, row(changed_at, seq)) FILTER (severity IS NOT NULL) AS severity, arg_max(passengers_on_board, row(changed_at, seq)) FILTER (passengers_on_board IS NOT NULL) AS passengers_on_board, arg_max(recovery_sent, row(changed_at, seq)) FILTER (recovery_sent IS NOT NULL) AS recovery_sent, arg_max(status, row(changed_at, seq)) FILTER (status IS NOT NULL) AS status, arg_max(resolved_at, row(changed_at, seq)) FILTER (resolved_at IS NOT NULL) AS resolved_at, arg_max(remarks, row(changed_at, seq)) FILTER (remarks IS NOT NULL) AS remarks FROM v GROUP BY incident_id)
SELECT b.id, b.incident_id, b.reported_at, coalesce(u.bus_registration, b.bus_registration) AS bus_registration, coalesce(u.route_no, b.route_no) AS route_no, coalesce(u.location, b.location) AS location, coalesce(u.issue_type, b.issue_type) AS issue_type, coalesce(u.severity, b.severity) AS severity, coalesce(u.passengers_on_board, b.passengers_on_board) AS passengers_on_board, coalesce(u.recovery_sent, b.recovery_sent) AS recovery_sent, coalesce(u.status, b.status) AS status, coalesce(u.resolved_at, b.resolved_at) AS resolved_at, coalesce(u.remarks, b.remarks) AS remarks FROM breakdown_cases b LEFT JOIN u USING (incident_id)
UNION ALL SELECT NULL, incident_id, first_at, bus_registration, route_no, location, issue_type, coalesce(severity, 'medium'), coalesce(passengers_on_board, 0), coalesce(recovery_sent, false), coalesce(status, 'open'), resolved_at, remarks FROM u
WHERE incident_id NOT IN (SELECT incident_id FROM breakdown_cases) AND bus_registration IS NOT NULL AND route_no IS NOT NULL AND location IS NOT NULL AND issue_type IS NOT NULL
