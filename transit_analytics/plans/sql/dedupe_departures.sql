SELECT route_no, departure_time, arrival_time, registration FROM (SELECT *, row_number() OVER (PARTITION BY route_no, departure_time ORDER BY registration) AS _r FROM buses) WHERE _r = 1
