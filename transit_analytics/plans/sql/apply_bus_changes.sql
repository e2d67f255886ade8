WITH e AS (SELECT DISTINCT * FROM bus_changes WHERE NOT (coalesce(status IS NOT NULL AND status NOT IN ('running', 'delayed', 'depot', 'breakdown'), false) OR coalesce(seats_occupied < 0, false))),
u AS (SELECT registration, max_by(status, (changed_at, seq)) FILTER (WHERE status IS NOT NULL) AS status, max_by(seats_occupied, (changed_at, seq)) FILTER (WHERE seats_occupied IS NOT NULL) AS seats_occupied, max_by(delay_mins, (changed_at, seq)) FILTER (WHERE delay_mins IS NOT NULL) AS delay_mins, max_by(current_stop_index, (changed_at, seq)) FILTER (WHERE current_stop_index IS NOT NULL) AS current_stop_index, max_by(last_gps_update, (changed_at, seq)) FILTER (WHERE last_gps_update IS NOT NULL) AS last_gps_update FROM e GROUP BY registration)
SELECT b.registration, b.route_no, coalesce(u.status, b.status) AS status, coalesce(u.seats_occupied, b.seats_occupied) AS seats_occupied, coalesce(u.delay_mins, b.delay_mins) AS delay_mins, coalesce(u.current_stop_index, b.current_stop_index) AS current_stop_index, coalesce(u.last_gps_update, b.last_gps_update) AS last_gps_update FROM buses b LEFT JOIN u USING (registration)
