WITH apps AS (SELECT DISTINCT * FROM pass_applications)
SELECT application_id, coalesce(length(aadhaar) >= 12, false) AS valid, CASE WHEN coalesce(length(aadhaar) >= 12, false) THEN NULL WHEN aadhaar IS NULL OR aadhaar = '' THEN 'identity_missing' ELSE 'identity_short' END AS reason FROM apps
