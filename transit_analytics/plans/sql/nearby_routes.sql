WITH s AS (SELECT id, route_no, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon FROM bus_stops WHERE route_no IN (SELECT route_no FROM routes)),
d AS (SELECT a.id AS stop_id, b.route_no, b.id AS nearest_id,
             2 * 6371000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS metres
      FROM s a JOIN s b ON a.route_no <> b.route_no AND abs(a.lat - b.lat) < 0.0001)
SELECT stop_id, route_no, nearest_id, metres FROM d WHERE metres <= 500 QUALIFY row_number() OVER (PARTITION BY stop_id, route_no ORDER BY metres, nearest_id) = 1
