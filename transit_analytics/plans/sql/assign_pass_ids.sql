WITH apps AS (SELECT DISTINCT * FROM pass_applications)
SELECT application_id, printf('CTP-%d-RVP-%07d', year(submitted_at AT TIME ZONE 'UTC'), 40000 + application_id) AS pass_id FROM apps
