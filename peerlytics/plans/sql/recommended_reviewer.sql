WITH f AS (
  SELECT first_peer_nickname AS p, second_peer_nickname AS q FROM friends
  WHERE first_peer_nickname IS NOT NULL AND second_peer_nickname IS NOT NULL
  UNION
  SELECT second_peer_nickname, first_peer_nickname FROM friends
  WHERE first_peer_nickname IS NOT NULL AND second_peer_nickname IS NOT NULL
), r AS (
  SELECT DISTINCT peer_nickname AS friend, recommended_peer_nickname AS rec FROM recommendations
  WHERE peer_nickname IS NOT NULL AND recommended_peer_nickname IS NOT NULL
), s AS (
  SELECT f.p AS peer, r.rec, count(DISTINCT f.q) AS score
  FROM f JOIN r ON r.friend = f.q
  WHERE f.p <> f.q AND r.rec <> f.p AND f.p IN (SELECT nickname FROM peers)
  GROUP BY f.p, r.rec
)
SELECT peer, rec AS recommended_peer FROM s WHERE score = (SELECT max(score) FROM s s2 WHERE s2.peer = s.peer)
