WITH k AS (SELECT registration, 'status.' || status AS key FROM buses)
SELECT k.registration, k.key, coalesce(nullif(o.text, ''), nullif(e.text, ''), k.key) AS label FROM k LEFT JOIN ui_text o ON o.lang = 'te' AND o.key = k.key LEFT JOIN ui_text e ON e.lang = 'en' AND e.key = k.key
