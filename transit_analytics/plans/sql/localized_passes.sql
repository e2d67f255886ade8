WITH k AS (SELECT id, pass_id, 'pass_type.' || pass_type AS tk, 'pass_status.' || status AS sk FROM epasses)
SELECT k.id, k.pass_id, coalesce(nullif(ot.text, ''), nullif(et.text, ''), k.tk) AS type_label, coalesce(nullif(os.text, ''), nullif(es.text, ''), k.sk) AS status_label FROM k LEFT JOIN ui_text ot ON ot.lang = 'te' AND ot.key = k.tk LEFT JOIN ui_text et ON et.lang = 'en' AND et.key = k.tk LEFT JOIN ui_text os ON os.lang = 'te' AND os.key = k.sk LEFT JOIN ui_text es ON es.lang = 'en' AND es.key = k.sk
