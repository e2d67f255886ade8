WITH s AS (SELECT DISTINCT seq, user_id, searched_at FROM search_log),
o AS (SELECT *, coalesce(searched_at > lag(searched_at) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM s WINDOW w AS (PARTITION BY user_id ORDER BY searched_at, seq)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY searched_at, seq) AS nr FROM o),
g AS (SELECT user_id, min(searched_at) AS started, max(searched_at) AS ended, count(*) AS searches FROM n GROUP BY user_id, nr)
SELECT g.*, (SELECT count(DISTINCT ticket_id) FROM tickets t WHERE t.user_id = g.user_id AND t.sold_at BETWEEN g.started AND g.ended + INTERVAL 30 MINUTE) AS tickets FROM g
