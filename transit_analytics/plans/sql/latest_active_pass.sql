SELECT mobile, id, pass_id, created_at FROM (SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY created_at DESC NULLS LAST, id DESC) AS _r FROM epasses WHERE status = 'active') WHERE _r = 1
