WITH e AS (SELECT DISTINCT seq, registration, status, changed_at::TIMESTAMP + INTERVAL 330 MINUTE AS start FROM bus_changes WHERE status IN ('running', 'delayed', 'depot', 'breakdown')),
h AS (SELECT route_no, status, start, coalesce(lead(start) OVER (PARTITION BY registration ORDER BY start, seq), (SELECT max(changed_at)::TIMESTAMP + INTERVAL 330 MINUTE FROM bus_changes)) AS stop FROM (SELECT e.*, b.route_no FROM e JOIN buses b USING (registration))),
d AS (SELECT *, unnest(generate_series(date_trunc('day', start)::TIMESTAMP, stop, INTERVAL 1 DAY)) AS day FROM h WHERE stop > start),
p AS (SELECT route_no, day::DATE AS day, status, epoch_us(least(stop, day + INTERVAL 1 DAY)) - epoch_us(greatest(start, day)) AS us FROM d)
SELECT route_no, day, coalesce(sum(us) FILTER (status = 'running'), 0) / 6e7 AS running, coalesce(sum(us) FILTER (status = 'delayed'), 0) / 6e7 AS delayed,
coalesce(sum(us) FILTER (status = 'depot'), 0) / 6e7 AS depot, coalesce(sum(us) FILTER (status = 'breakdown'), 0) / 6e7 AS breakdown FROM p WHERE us > 0 GROUP BY ALL
