SELECT DISTINCT * FROM (SELECT 'bus_stops' AS table_name, id, route_no FROM bus_stops WHERE route_no IS NULL OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL) UNION ALL SELECT 'buses' AS table_name, id, route_no FROM buses WHERE route_no IS NULL OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL) UNION ALL SELECT 'timetable' AS table_name, id, route_no FROM timetable WHERE route_no IS NULL OR route_no NOT IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL))
