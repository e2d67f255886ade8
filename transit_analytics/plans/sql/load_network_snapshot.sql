SELECT 'routes' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE (route_no IS NULL OR route_name IS NULL OR from_stop IS NULL OR to_stop IS NULL OR bus_type IS NULL OR depot IS NULL OR capacity IS NULL OR fleet_size IS NULL OR distance_km IS NULL OR duration_mins IS NULL OR first_departure IS NULL OR last_departure IS NULL OR (bus_type IS NOT NULL AND bus_type NOT IN ('city_ordinary', 'metro_express', 'metro_luxury')))) AS rows_bad, (SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY route_no ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _r FROM (SELECT DISTINCT * FROM routes WHERE NOT (route_no IS NULL OR route_name IS NULL OR from_stop IS NULL OR to_stop IS NULL OR bus_type IS NULL OR depot IS NULL OR capacity IS NULL OR fleet_size IS NULL OR distance_km IS NULL OR duration_mins IS NULL OR first_departure IS NULL OR last_departure IS NULL OR (bus_type IS NOT NULL AND bus_type NOT IN ('city_ordinary', 'metro_express', 'metro_luxury'))))) WHERE _r = 1) AS rows_kept FROM routes
UNION ALL
SELECT 'bus_stops' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE (stop_name IS NULL OR route_no IS NULL OR stop_index IS NULL OR city IS NULL OR district IS NULL OR latitude IS NULL OR longitude IS NULL OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL))) AS rows_bad, (SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY route_no, stop_index ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _r FROM (SELECT DISTINCT * FROM bus_stops WHERE NOT (stop_name IS NULL OR route_no IS NULL OR stop_index IS NULL OR city IS NULL OR district IS NULL OR latitude IS NULL OR longitude IS NULL OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL)))) WHERE _r = 1) AS rows_kept FROM bus_stops
UNION ALL
SELECT 'timetable' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE (route_no IS NULL OR departure_time IS NULL OR arrival_time IS NULL OR days_of_operation IS NULL OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL))) AS rows_bad, (SELECT count(*) FROM (SELECT DISTINCT * FROM timetable WHERE NOT (route_no IS NULL OR departure_time IS NULL OR arrival_time IS NULL OR days_of_operation IS NULL OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL)))) AS rows_kept FROM timetable
UNION ALL
SELECT 'buses' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE (registration IS NULL OR route_no IS NULL OR status IS NULL OR current_stop_index IS NULL OR seats_occupied IS NULL OR departure_time IS NULL OR arrival_time IS NULL OR delay_mins IS NULL OR (status IS NOT NULL AND status NOT IN ('running', 'delayed', 'depot', 'breakdown')) OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL))) AS rows_bad, (SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY registration ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS _r FROM (SELECT DISTINCT * FROM buses WHERE NOT (registration IS NULL OR route_no IS NULL OR status IS NULL OR current_stop_index IS NULL OR seats_occupied IS NULL OR departure_time IS NULL OR arrival_time IS NULL OR delay_mins IS NULL OR (status IS NOT NULL AND status NOT IN ('running', 'delayed', 'depot', 'breakdown')) OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL)))) WHERE _r = 1) AS rows_kept FROM buses
