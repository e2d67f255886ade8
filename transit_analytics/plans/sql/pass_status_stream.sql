WITH e AS (SELECT DISTINCT * FROM pass_changes WHERE status IN ('active', 'pending', 'rejected', 'expired') AND pass_id IN (SELECT pass_id FROM epasses)),
u AS (SELECT pass_id, max_by(status, (changed_at, seq)) AS status, max_by(changed_at, (changed_at, seq)) AS last_at, count(DISTINCT seq) AS events FROM e GROUP BY pass_id)
SELECT pass_id, status, CASE WHEN status IN ('active', 'rejected') THEN last_at END AS decided_at, events FROM u
