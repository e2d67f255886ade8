WITH e AS (SELECT DISTINCT * FROM pass_changes WHERE status IN ('active', 'pending', 'rejected', 'expired')),
u AS (SELECT pass_id, max_by(status, (changed_at, seq)) AS status, max(changed_at) AS at FROM e GROUP BY pass_id)
SELECT p.id, p.pass_id, coalesce(u.status, p.status) AS status, CASE WHEN u.status IS NOT NULL THEN u.at ELSE p.updated_at END AS updated_at FROM epasses p LEFT JOIN u USING (pass_id)
