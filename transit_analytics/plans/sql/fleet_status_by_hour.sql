WITH e AS (SELECT DISTINCT * FROM bus_changes WHERE NOT (coalesce(status IS NOT NULL AND status NOT IN ('running', 'delayed', 'depot', 'breakdown'), false) OR coalesce(seats_occupied < 0, false)) AND status IS NOT NULL),
f AS (SELECT DISTINCT registration, route_no FROM buses),
l AS (SELECT f.route_no, e.registration, e.changed_at AT TIME ZONE 'Asia/Kolkata' AS lt, e.status FROM e JOIN f USING (registration))
SELECT route_no, CAST(lt AS DATE) AS local_date, hour(lt) AS hour, status, count(*) AS events, count(DISTINCT registration) AS vehicles FROM l GROUP BY ALL
