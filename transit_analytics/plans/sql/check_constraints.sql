SELECT DISTINCT * FROM (
SELECT 'routes' AS table_name, id, 'not_null:route_no' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE route_no IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:route_name' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE route_name IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:from_stop' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE from_stop IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:to_stop' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE to_stop IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:bus_type' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE bus_type IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:depot' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE depot IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:capacity' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE capacity IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:fleet_size' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE fleet_size IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:distance_km' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE distance_km IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:duration_mins' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE duration_mins IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:first_departure' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE first_departure IS NULL
UNION ALL
SELECT 'routes' AS table_name, id, 'not_null:last_departure' AS rule, CAST(NULL AS VARCHAR) AS value FROM routes WHERE last_departure IS NULL
UNION ALL
SELECT 'routes', id, 'enum:bus_type', CAST(bus_type AS VARCHAR) FROM routes WHERE bus_type IS NOT NULL AND bus_type NOT IN ('city_ordinary', 'metro_express', 'metro_luxury')
UNION ALL
SELECT 'bus_stops' AS table_name, id, 'not_null:stop_name' AS rule, CAST(NULL AS VARCHAR) AS value FROM bus_stops WHERE stop_name IS NULL
UNION ALL
SELECT 'bus_stops' AS table_name, id, 'not_null:route_no' AS rule, CAST(NULL AS VARCHAR) AS value FROM bus_stops WHERE route_no IS NULL
UNION ALL
SELECT 'bus_stops' AS table_name, id, 'not_null:stop_index' AS rule, CAST(NULL AS VARCHAR) AS value FROM bus_stops WHERE stop_index IS NULL
UNION ALL
SELECT 'bus_stops' AS table_name, id, 'not_null:city' AS rule, CAST(NULL AS VARCHAR) AS value FROM bus_stops WHERE city IS NULL
UNION ALL
SELECT 'bus_stops' AS table_name, id, 'not_null:district' AS rule, CAST(NULL AS VARCHAR) AS value FROM bus_stops WHERE district IS NULL
UNION ALL
SELECT 'bus_stops' AS table_name, id, 'not_null:latitude' AS rule, CAST(NULL AS VARCHAR) AS value FROM bus_stops WHERE latitude IS NULL
UNION ALL
SELECT 'bus_stops' AS table_name, id, 'not_null:longitude' AS rule, CAST(NULL AS VARCHAR) AS value FROM bus_stops WHERE longitude IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:registration' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE registration IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:route_no' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE route_no IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:status' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE status IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:current_stop_index' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE current_stop_index IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:seats_occupied' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE seats_occupied IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:departure_time' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE departure_time IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:arrival_time' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE arrival_time IS NULL
UNION ALL
SELECT 'buses' AS table_name, id, 'not_null:delay_mins' AS rule, CAST(NULL AS VARCHAR) AS value FROM buses WHERE delay_mins IS NULL
UNION ALL
SELECT 'buses', id, 'enum:status', CAST(status AS VARCHAR) FROM buses WHERE status IS NOT NULL AND status NOT IN ('running', 'delayed', 'depot', 'breakdown')
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:pass_id' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE pass_id IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:holder_name' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE holder_name IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:aadhaar_last4' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE aadhaar_last4 IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:mobile' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE mobile IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:pass_type' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE pass_type IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:route' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE route IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:payment_method' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE payment_method IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:amount' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE amount IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:status' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE status IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:valid_from' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE valid_from IS NULL
UNION ALL
SELECT 'epasses' AS table_name, id, 'not_null:valid_until' AS rule, CAST(NULL AS VARCHAR) AS value FROM epasses WHERE valid_until IS NULL
UNION ALL
SELECT 'epasses', id, 'enum:pass_type', CAST(pass_type AS VARCHAR) FROM epasses WHERE pass_type IS NOT NULL AND pass_type NOT IN ('daily', 'monthly', 'student', 'senior')
UNION ALL
SELECT 'epasses', id, 'enum:status', CAST(status AS VARCHAR) FROM epasses WHERE status IS NOT NULL AND status NOT IN ('active', 'pending', 'rejected', 'expired')
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:incident_id' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE incident_id IS NULL
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:bus_registration' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE bus_registration IS NULL
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:route_no' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE route_no IS NULL
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:location' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE location IS NULL
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:issue_type' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE issue_type IS NULL
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:severity' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE severity IS NULL
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:passengers_on_board' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE passengers_on_board IS NULL
UNION ALL
SELECT 'breakdown_cases' AS table_name, id, 'not_null:status' AS rule, CAST(NULL AS VARCHAR) AS value FROM breakdown_cases WHERE status IS NULL
UNION ALL
SELECT 'breakdown_cases', id, 'enum:severity', CAST(severity AS VARCHAR) FROM breakdown_cases WHERE severity IS NOT NULL AND severity NOT IN ('low', 'medium', 'high', 'critical')
UNION ALL
SELECT 'breakdown_cases', id, 'enum:status', CAST(status AS VARCHAR) FROM breakdown_cases WHERE status IS NOT NULL AND status NOT IN ('open', 'under_recovery', 'resolved')
UNION ALL
SELECT 'announcements' AS table_name, id, 'not_null:message' AS rule, CAST(NULL AS VARCHAR) AS value FROM announcements WHERE message IS NULL
UNION ALL
SELECT 'announcements' AS table_name, id, 'not_null:type' AS rule, CAST(NULL AS VARCHAR) AS value FROM announcements WHERE type IS NULL
UNION ALL
SELECT 'announcements', id, 'enum:type', CAST(type AS VARCHAR) FROM announcements WHERE type IS NOT NULL AND type NOT IN ('info', 'warning', 'success')
UNION ALL
SELECT 'timetable' AS table_name, id, 'not_null:route_no' AS rule, CAST(NULL AS VARCHAR) AS value FROM timetable WHERE route_no IS NULL
UNION ALL
SELECT 'timetable' AS table_name, id, 'not_null:departure_time' AS rule, CAST(NULL AS VARCHAR) AS value FROM timetable WHERE departure_time IS NULL
UNION ALL
SELECT 'timetable' AS table_name, id, 'not_null:arrival_time' AS rule, CAST(NULL AS VARCHAR) AS value FROM timetable WHERE arrival_time IS NULL
UNION ALL
SELECT 'timetable' AS table_name, id, 'not_null:days_of_operation' AS rule, CAST(NULL AS VARCHAR) AS value FROM timetable WHERE days_of_operation IS NULL
)
