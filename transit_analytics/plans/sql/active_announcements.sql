SELECT id, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id ASC) AS INTEGER) AS rank, type, message FROM announcements WHERE active = true
