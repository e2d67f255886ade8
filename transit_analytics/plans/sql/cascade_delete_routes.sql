SELECT 'routes' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE route_no IS NULL OR route_no NOT IN (SELECT DISTINCT route_no FROM routes WHERE route_no LIKE '%K')) AS rows_after FROM routes
UNION ALL
SELECT 'bus_stops' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE route_no IS NULL OR route_no NOT IN (SELECT DISTINCT route_no FROM routes WHERE route_no LIKE '%K')) AS rows_after FROM bus_stops
UNION ALL
SELECT 'buses' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE route_no IS NULL OR route_no NOT IN (SELECT DISTINCT route_no FROM routes WHERE route_no LIKE '%K')) AS rows_after FROM buses
UNION ALL
SELECT 'timetable' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE route_no IS NULL OR route_no NOT IN (SELECT DISTINCT route_no FROM routes WHERE route_no LIKE '%K')) AS rows_after FROM timetable
UNION ALL
SELECT 'breakdown_cases', count(*), count(*) FROM breakdown_cases
UNION ALL
SELECT 'epasses', count(*), count(*) FROM epasses
