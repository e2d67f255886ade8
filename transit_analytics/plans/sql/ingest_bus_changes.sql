WITH e AS (SELECT DISTINCT * FROM bus_changes),
l AS (SELECT *, max(changed_at) OVER (PARTITION BY registration ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e)
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE (coalesce(status IS NOT NULL AND status NOT IN ('running', 'delayed', 'depot', 'breakdown'), false) OR coalesce(seats_occupied < 0, false))) AS invalid, count(*) FILTER (WHERE registration NOT IN (SELECT registration FROM buses)) AS unknown, count(*) FILTER (WHERE changed_at < prev) AS late FROM l GROUP BY 1
