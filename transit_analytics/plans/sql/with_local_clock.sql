WITH d AS (SELECT * EXCLUDE (_d) FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) _d FROM bus_changes) WHERE _d = 1),
l AS (SELECT seq, (changed_at AT TIME ZONE 'Asia/Kolkata') AS lt FROM d)
SELECT seq, CAST(lt AS DATE) AS local_date, hour(lt) AS hour, hour(lt) * 60 + minute(lt) AS minute_of_day, printf('%02d:%02d %s', CASE WHEN hour(lt) % 12 = 0 THEN 12 ELSE hour(lt) % 12 END, minute(lt), CASE WHEN hour(lt) < 12 THEN 'AM' ELSE 'PM' END) AS clock12 FROM l
