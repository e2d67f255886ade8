WITH i AS (SELECT DISTINCT * FROM breakdown_cases),
m AS (SELECT *, (epoch_us(resolved_at) - epoch_us(reported_at)) / 60e6 AS mins, coalesce(status IN ('open', 'under_recovery'), false) AS unresolved FROM i)
SELECT route_no, severity, count(*) AS incidents, count(*) FILTER (WHERE status = 'open') AS open, count(*) FILTER (WHERE status = 'under_recovery') AS under_recovery, count(*) FILTER (WHERE status = 'resolved') AS resolved, coalesce(sum(passengers_on_board) FILTER (WHERE unresolved), 0) AS riders_affected, count(*) FILTER (WHERE unresolved AND NOT coalesce(recovery_sent, false)) AS awaiting_recovery, avg(mins) FILTER (WHERE status = 'resolved' AND mins >= 0) AS mean_minutes_to_resolve FROM m GROUP BY route_no, severity
