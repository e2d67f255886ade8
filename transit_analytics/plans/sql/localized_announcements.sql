WITH t AS (SELECT DISTINCT * FROM notice_text WHERE text <> '')
SELECT a.id, l.lang, a.type, coalesce(o.text, e.text, 'notice.' || a.type) AS label, a.message
FROM announcements a CROSS JOIN (VALUES ('en'), ('te'), ('hi')) l(lang) LEFT JOIN t o ON o.lang = l.lang AND o.key = 'notice.' || a.type
LEFT JOIN t e ON e.lang = 'en' AND e.key = 'notice.' || a.type WHERE a.active
