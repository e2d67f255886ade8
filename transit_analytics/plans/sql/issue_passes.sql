WITH a AS (SELECT DISTINCT * FROM pass_applications)
SELECT application_id, printf('CTP-%d-RVP-%07d', year(submitted_at AT TIME ZONE 'UTC'), 40000 + application_id) AS pass_id, right(aadhaar, 4) AS aadhaar_last4, CAST(CASE pass_type WHEN 'monthly' THEN 350 WHEN 'student' THEN 150 WHEN 'senior' THEN 175 WHEN 'daily' THEN 50 END AS DECIMAL(10,2)) AS amount, 'pending' AS status, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS valid_from, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) + 30 AS valid_until, payment = 'upi_autopay' AS auto_renewal, payment AS payment_method FROM a WHERE aadhaar IS NOT NULL AND length(aadhaar) >= 12 AND pass_type IN ('daily', 'monthly', 'student', 'senior') AND holder_name IS NOT NULL AND mobile IS NOT NULL AND route IS NOT NULL AND payment IS NOT NULL
