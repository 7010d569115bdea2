-- Share of booked-unbooked pairs that each model, and the site, put in the right order.
WITH s AS (SELECT DISTINCT * FROM model_scores),
d AS (SELECT DISTINCT * FROM search_log),
r AS (SELECT s.model_id, s.srch_id, s.score, s.label, d.position FROM s JOIN d USING (srch_id, prop_id)),
p AS (SELECT a.model_id, a.srch_id,
             CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END::DOUBLE AS model_win,
             CASE WHEN a.position < b.position THEN 1 WHEN a.position = b.position THEN 0.5 ELSE 0 END::DOUBLE AS shown_win
      FROM r a JOIN r b ON a.model_id = b.model_id AND a.srch_id = b.srch_id AND a.label = 1 AND b.label = 0)
SELECT m.model_id, count(DISTINCT p.srch_id) AS searches, count(p.srch_id) AS pairs,
       avg(model_win) AS model_share, avg(shown_win) AS shown_share
FROM (SELECT DISTINCT model_id FROM s) m LEFT JOIN p ON p.model_id = m.model_id
GROUP BY m.model_id
