SELECT route_no, bus_type, capacity, CAST(distance_km AS DECIMAL(9,3)) AS distance_km FROM routes
