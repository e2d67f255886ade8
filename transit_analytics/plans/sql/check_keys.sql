SELECT 'routes' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT routes) AS versions FROM routes WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'routes' AS table_name, 'route_no' AS key_name, CAST(route_no AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT routes) AS versions FROM routes WHERE route_no IS NOT NULL GROUP BY CAST(route_no AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'bus_stops' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT bus_stops) AS versions FROM bus_stops WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'bus_stops' AS table_name, 'route_no,stop_index' AS key_name, CAST(route_no AS VARCHAR) || '|' || CAST(stop_index AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT bus_stops) AS versions FROM bus_stops WHERE route_no IS NOT NULL AND stop_index IS NOT NULL GROUP BY CAST(route_no AS VARCHAR) || '|' || CAST(stop_index AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'buses' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT buses) AS versions FROM buses WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'buses' AS table_name, 'registration' AS key_name, CAST(registration AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT buses) AS versions FROM buses WHERE registration IS NOT NULL GROUP BY CAST(registration AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'epasses' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT epasses) AS versions FROM epasses WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'epasses' AS table_name, 'pass_id' AS key_name, CAST(pass_id AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT epasses) AS versions FROM epasses WHERE pass_id IS NOT NULL GROUP BY CAST(pass_id AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'breakdown_cases' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT breakdown_cases) AS versions FROM breakdown_cases WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) >= 2
UNION ALL
SELECT 'breakdown_cases' AS table_name, 'incident_id' AS key_name, CAST(incident_id AS VARCHAR) AS key_value, count(*) AS rows, count(DISTINCT breakdown_cases) AS versions FROM breakdown_cases WHERE incident_id IS NOT NULL GROUP BY CAST(incident_id AS VARCHAR) HAVING count(*) >= 2
