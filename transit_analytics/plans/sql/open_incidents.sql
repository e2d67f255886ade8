WITH e AS (SELECT DISTINCT * FROM bus_changes WHERE NOT (coalesce(status IS NOT NULL AND status NOT IN ('running', 'delayed', 'depot', 'breakdown'), false) OR coalesce(seats_occupied < 0, false))),
u AS (SELECT registration, max_by(status, (changed_at, seq)) FILTER (WHERE status IS NOT NULL) AS status, max_by(seats_occupied, (changed_at, seq)) FILTER (WHERE seats_occupied IS NOT NULL) AS seats_occupied, max_by(delay_mins, (changed_at, seq)) FILTER (WHERE delay_mins IS NOT NULL) AS delay_mins, max_by(current_stop_index, (changed_at, seq)) FILTER (WHERE current_stop_index IS NOT NULL) AS current_stop_index, max_by(last_gps_update, (changed_at, seq)) FILTER (WHERE last_gps_update IS NOT NULL) AS last_gps_update FROM e GROUP BY registration),
v AS (SELECT b.registration, b.route_no, coalesce(u.status, b.status) AS status, coalesce(u.seats_occupied, b.seats_occupied) AS seats FROM buses b LEFT JOIN u USING (registration)),
i AS (SELECT DISTINCT * FROM breakdown_cases WHERE status IN ('open', 'under_recovery'))
SELECT i.incident_id, i.route_no, i.bus_registration, i.severity, i.status, i.reported_at, i.passengers_on_board, v.route_no AS vehicle_route, v.status AS vehicle_status, v.seats AS vehicle_seats, v.registration IS NOT NULL AS vehicle_known, i.route_no IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL) AS route_known, coalesce(v.route_no = i.route_no, false) AS on_own_route FROM i LEFT JOIN v ON v.registration = i.bus_registration
