WITH p AS (SELECT *, CASE WHEN coalesce(auto_renewal, false) AND valid_until BETWEEN DATE '2026-03-09' AND DATE '2026-03-12' THEN 'renew' WHEN valid_until < DATE '2026-03-09' THEN 'expire' END AS action FROM epasses WHERE status = 'active')
SELECT id, pass_id, action, CASE action WHEN 'renew' THEN 'active' ELSE 'expired' END AS status, CASE action WHEN 'renew' THEN valid_until + 30 ELSE valid_until END AS valid_until,
CASE WHEN action = 'expire' THEN 0 WHEN pass_type = 'monthly' THEN 350 WHEN pass_type = 'student' THEN 150 WHEN pass_type = 'senior' THEN 175 ELSE 50 END::DECIMAL(10, 2) AS charge
FROM p WHERE action IS NOT NULL
