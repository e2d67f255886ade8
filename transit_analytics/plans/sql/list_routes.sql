SELECT route_no, CAST(row_number() OVER (ORDER BY route_no) AS INTEGER) AS rank FROM (SELECT DISTINCT route_no FROM routes WHERE route_no IS NOT NULL)
