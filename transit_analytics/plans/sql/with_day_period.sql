WITH d AS (SELECT * EXCLUDE (_d) FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) _d FROM bus_changes) WHERE _d = 1),
l AS (SELECT seq, hour((changed_at AT TIME ZONE 'Asia/Kolkata')) AS hour FROM d)
SELECT seq, hour, CASE WHEN hour BETWEEN 6 AND 9 THEN 'morning_peak' WHEN hour BETWEEN 17 AND 20 THEN 'evening_peak' WHEN hour >= 22 OR hour < 5 THEN 'night' ELSE 'off_peak' END AS period FROM l
