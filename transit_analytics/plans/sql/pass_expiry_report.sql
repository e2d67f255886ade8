WITH e AS (SELECT DISTINCT * FROM pass_changes WHERE status IN ('active', 'pending', 'rejected', 'expired')),
u AS (SELECT pass_id, max_by(status, (changed_at, seq)) AS status FROM e GROUP BY pass_id),
p AS (SELECT p.pass_type, p.route, p.valid_until, p.auto_renewal, coalesce(u.status, p.status) AS status FROM epasses p LEFT JOIN u USING (pass_id)),
d AS (SELECT CAST(max(changed_at) AT TIME ZONE 'UTC' AS DATE) AS as_of FROM pass_changes)
SELECT pass_type, route, count(*) AS active, count(*) FILTER (WHERE valid_until < d.as_of) AS lapsed, count(*) FILTER (WHERE valid_until < d.as_of AND coalesce(auto_renewal, false)) AS lapsed_auto_renewal, d.as_of FROM p, d WHERE status = 'active' GROUP BY pass_type, route, d.as_of
