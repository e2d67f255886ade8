SELECT route_no, CAST(row_number() OVER (PARTITION BY route_no ORDER BY stop_index ASC NULLS LAST, id) AS INTEGER) AS position, stop_index, stop_name, id FROM bus_stops
