WITH r AS (SELECT DISTINCT id, route_no, bus_type, ac, distance_km FROM routes),
f AS (SELECT id, route_no, CAST(floor(CAST(distance_km AS DOUBLE) * CASE bus_type WHEN 'city_ordinary' THEN 1.8 WHEN 'metro_express' THEN 2.5 WHEN 'metro_luxury' THEN 3.5 ELSE 2.0 END::DOUBLE + 0.5) AS INTEGER) AS base, CASE WHEN ac THEN 20 ELSE 10 END AS fee FROM r)
SELECT id, route_no, base, fee, base + fee AS total FROM f
