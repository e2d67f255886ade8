SELECT id, pass_id, status, CASE WHEN status IN ('active', 'rejected') THEN updated_at END AS decided_at FROM epasses WHERE pass_id IN (SELECT pass_id FROM pass_changes)
