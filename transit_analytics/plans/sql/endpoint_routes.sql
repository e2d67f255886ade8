WITH sreq AS (SELECT DISTINCT seq, regexp_replace(from_stop, '^\s+|\s+$', '', 'g') AS f, regexp_replace(to_stop, '^\s+|\s+$', '', 'g') AS t FROM search_log WHERE length(regexp_replace(from_stop, '^\s+|\s+$', '', 'g')) > 0 AND length(regexp_replace(to_stop, '^\s+|\s+$', '', 'g')) > 0),
endp AS (SELECT DISTINCT q.seq, r.route_no FROM sreq q JOIN routes r ON r.route_no IS NOT NULL AND ((contains(lower(regexp_replace(r.from_stop, '^\s+|\s+$', '', 'g')), lower(q.f)) AND contains(lower(regexp_replace(r.to_stop, '^\s+|\s+$', '', 'g')), lower(q.t))) OR (contains(lower(regexp_replace(r.from_stop, '^\s+|\s+$', '', 'g')), lower(q.t)) AND contains(lower(regexp_replace(r.to_stop, '^\s+|\s+$', '', 'g')), lower(q.f)))))
SELECT seq, route_no FROM endp
